"""An interpolated modified Kneser-Ney model over word pairs, and the log probability of texts under it.

Spark counts words and word pairs over the training texts. The counts are stored as arrays sorted by hash, one
file for each range of hashes, in the shared work folder. Workers map these files into memory to score texts,
so a model may be larger than a worker's memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read
from trailmetrics.llm.wordhash import LOWER_ASCII, Chunk, mix, split_words, text_chunks
from trailmetrics.session import fresh_work_path

#: The token that ends every text; it is also what the first word of a text follows.
END = np.uint64(0x5851F42D4C957F2D)
PART_TOKENS = 3_000_000
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts of a chunk, each text closed by ``END``, and where each text's tokens begin."""
    words = split_words(chunk, LOWER_ASCII)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def followed(tokens: np.ndarray) -> np.ndarray:
    """The token before each token."""
    return np.concatenate([[END], tokens[:-1]])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of each column of ``values``."""
    distinct, group = np.unique(keys, return_inverse=True)
    return distinct, np.column_stack([np.bincount(group, column, len(distinct)) for column in values.T]).astype(np.int64)


class HashArrays:
    """Sorted hashes with integer values, one pair of files for each part, mapped into memory when first read."""

    def __init__(self, folder: str, name: str) -> None:
        self.folder, self.name = folder, name
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def write(self, part: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a part; files appear whole, so a repeated task replaces them by the same."""
        os.makedirs(self.folder, exist_ok=True)
        for kind, array in (("values", values.astype(np.min_scalar_type(values.max(initial=0)))), ("keys", keys)):
            unfinished = f"{self.folder}/{uuid.uuid4().hex}.npy"
            np.save(unfinished, array)
            os.replace(unfinished, f"{self.folder}/{self.name}-{part}-{kind}.npy")

    def part(self, part: int) -> tuple[np.ndarray, np.ndarray] | None:
        if part not in self.open:
            path = f"{self.folder}/{self.name}-{part}-"
            if not os.path.exists(f"{path}keys.npy"):
                return None
            self.open[part] = np.load(f"{path}keys.npy", mmap_mode="r"), np.load(f"{path}values.npy", mmap_mode="r")
        return self.open[part]

    def find(self, parts: np.ndarray, keys: np.ndarray, columns: int) -> np.ndarray:
        """Values of each key, 0 if it is not stored; ``parts`` and ``keys`` are sorted by part."""
        out = np.zeros((len(keys), columns), np.int64)
        cuts = np.flatnonzero(np.diff(parts)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(keys)]) if len(keys) else ():
            stored = self.part(int(parts[lo]))
            if stored and len(stored[0]):
                at = np.minimum(np.searchsorted(stored[0], keys[lo:hi]), len(stored[0]) - 1)
                out[lo:hi] = np.where((stored[0][at] == keys[lo:hi])[:, None], stored[1][at], 0)
        return out


class Layout(NamedTuple):
    """Where the model lies and over how many parts its words and pairs are dealt."""

    folder: str
    parts: int
    tokens: int = 0

    def word_part(self, words: np.ndarray) -> np.ndarray:
        return ((words >> np.uint64(40)) * np.uint64(self.parts) >> np.uint64(24)).astype(np.int64)

    def pair_part(self, before: np.ndarray, words: np.ndarray, count: np.ndarray) -> np.ndarray:
        """By the first word; pairs of very frequent first words are dealt over several parts by the second."""
        deals = np.minimum(self.parts, 1 + count * self.parts // max(1, self.tokens)).astype(np.uint64)
        return (self.word_part(before) + (words % deals).astype(np.int64)) % self.parts

    def words(self, name: str) -> HashArrays:
        return HashArrays(self.folder, name)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + words)


def _by_part(parts: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Split sorted parallel arrays where the part changes."""
    cuts = np.flatnonzero(np.diff(parts)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(parts)]) if len(parts) else ():
        yield int(parts[lo]), [a[lo:hi] for a in arrays]


def _blocks(rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array([r[0] for r in rows], pa.int64()), "keys": pa.array([r[1].tobytes() for r in rows], pa.binary()),
                            "data": pa.array([r[2].tobytes() for r in rows], pa.binary())})


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in column])


_BLOCK = "part bigint, keys binary, data binary"


class Model(NamedTuple):
    layout: Layout
    words: int                  # distinct training tokens
    pairs: int                  # distinct training pairs
    discounts: tuple[float, float, float]
    word_discount: float

    def score(self, chunk: Chunk) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities under word frequencies and under the model."""
        sequence, bounds = tokens(chunk)
        layout = self.layout
        distinct, place = np.unique(sequence, return_inverse=True)
        known = layout.words("words").find(layout.word_part(distinct), distinct, 5)
        first = np.concatenate([known[np.searchsorted(distinct, END)][None] if len(distinct) else known, known[place[:-1]]])
        count, seen_before = known[place, 0], known[place, 4]
        total, once, twice, more = first[:, :4].T
        held, paired = np.zeros(len(sequence), np.int64), np.flatnonzero((total > 0) & (count > 0))
        before, word = followed(sequence)[paired], sequence[paired]
        keys, at, back = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
        parts = layout.pair_part(before[at], word[at], total[paired][at])
        order = np.argsort(parts, kind="stable")
        found = np.empty(len(keys), np.int64)
        found[order] = layout.words("pairs").find(parts[order], keys[order], 1)[:, 0]
        held[paired] = found[back]
        lower = (np.maximum(seen_before - self.word_discount, 0) + self.word_discount * self.words / (self.words + 1)) / max(1, self.pairs)
        one, two, three = self.discounts
        higher = held - np.array([0, one, two, three])[np.minimum(held, 3)]
        left_over = one * once + two * twice + three * more
        known_before = total > 0
        chance = np.where(known_before, (higher + left_over * lower) / np.maximum(total, 1), lower)
        base = np.log10((count + 1) / (layout.tokens + self.words + 1))
        add = lambda values: np.add.reduceat(values, bounds[:-1])
        return {"n_tokens": np.diff(bounds), "n_known": add((count > 0).astype(np.int64)), "base_score": add(base), "score": add(np.log10(chance))}


def train(docs: DataFrame, text_col: str = "text") -> Model | None:
    """Count words and pairs over all texts and write the model; None when there is no text."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    if not size[0]:
        return None
    folder = fresh_work_path(docs.sparkSession, "language-model")
    if "://" in folder.replace("file://", "") or not folder.removeprefix("file:").startswith("/"):
        raise ValueError(f"the model is mapped into memory, so the shared work folder must be mounted on all workers: {folder}")
    layout = Layout("/" + folder.removeprefix("file:").lstrip("/"), 1 + int(size[1] / 6 + size[0]) // PART_TOKENS)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _token_runs(batches):
            keys, counts = np.unique(held, return_counts=True)
            yield _blocks([(part, k, c) for part, (k, c) in _by_part(layout.word_part(keys), keys, counts.astype(np.int32))])

    def store_words(table: pa.Table) -> pa.Table:
        keys, counts = _sum_by_key(_joined(table.column("keys"), np.uint64), _joined(table.column("data"), np.int32)[:, None])
        layout.words("counts").write(table.column("part")[0].as_py(), keys, counts)
        return pa.table({"tokens": pa.array([int(counts.sum())])})

    counted = texts.mapInArrow(count_words, _BLOCK).groupBy("part").applyInArrow(store_words, "tokens bigint")
    layout = layout._replace(tokens=counted.agg(F.sum("tokens")).first()[0])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of = layout.words("counts")
        for word in _token_runs(batches):
            before = followed(word)
            _, at, counts = np.unique(pair_keys(before, word), return_index=True, return_counts=True)
            order = np.argsort(before[at])
            before, word, counts = before[at][order], word[at][order], counts[order].astype(np.int32)
            firsts, group = np.unique(before, return_inverse=True)
            parts = layout.pair_part(before, word, counts_of.find(layout.word_part(firsts), firsts, 1)[group, 0])
            order = np.argsort(parts, kind="stable")
            yield _blocks([(part, np.concatenate([b, w]), c) for part, (b, w, c) in _by_part(parts[order], before[order], word[order], counts[order])])

    def store_pairs(table: pa.Table) -> pa.Table:
        """Store the pairs; return for each word its pairs seen once, twice and more as first word, and its pairs as second."""
        blocks = [np.frombuffer(x.as_buffer(), np.uint64).reshape(2, -1) for x in table.column("keys")]
        before, word = np.concatenate(blocks, axis=1)
        keys, at, group = np.unique(pair_keys(before, word), return_index=True, return_inverse=True)
        counts = np.bincount(group, _joined(table.column("data"), np.int32), len(keys)).astype(np.int64)
        layout.words("pairs").write(table.column("part")[0].as_py(), keys, counts[:, None])
        as_first = np.column_stack([counts == 1, counts == 2, counts > 2, np.zeros(len(keys), bool)]).astype(np.int64)
        as_second = np.zeros((len(keys), 4), np.int64)
        as_second[:, 3] = 1
        sums = [_sum_by_key(before[at], as_first), _sum_by_key(word[at], as_second)]
        rows = [(part, k, s.astype(np.int32)) for keys_of, sum_of in sums for part, (k, s) in _by_part(layout.word_part(keys_of), keys_of, sum_of)]
        out = pa.Table.from_batches([_blocks(rows)])
        frequencies = [[int((counts == n).sum()) for n in range(1, 5)], *[[0] * 4] * (len(rows) - 1)]
        return out.append_column("frequencies", pa.array(frequencies, pa.list_(pa.int64())))

    stats = write_and_read(texts.mapInArrow(count_pairs, _BLOCK).groupBy("part").applyInArrow(
        store_pairs, _BLOCK + ", frequencies array<bigint>"), "language-model-pairs")

    def join_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = layout.words("counts").part(part)
        found, sums = _sum_by_key(_joined(table.column("keys"), np.uint64), _joined(table.column("data"), np.int32).reshape(-1, 4))
        values = np.column_stack([counts, np.zeros((len(keys), 4), np.int64)])
        values[np.searchsorted(keys, found), 1:] = sums
        layout.words("words").write(part, np.asarray(keys), values)
        seen = values[:, 4]
        return pa.table({n: pa.array([int(v)]) for n, v in (("words", len(keys)), ("pairs", seen.sum()), ("once", (seen == 1).sum()), ("twice", (seen == 2).sum()))})

    totals = stats.select("part", "keys", "data").groupBy("part").applyInArrow(join_words, "words bigint, pairs bigint, once bigint, twice bigint")
    words, pairs, once, twice = totals.agg(*[F.sum(c) for c in ("words", "pairs", "once", "twice")]).first()
    n = [x or 0 for x in stats.agg(*[F.sum(F.col("frequencies")[i]) for i in range(4)]).first()]
    y = n[0] / max(1, n[0] + 2 * n[1])
    discounts = tuple(min(max(k - (k + 1) * y * n[k] / max(1, n[k - 1]), 0.1 * k), 0.9 * k) for k in (1, 2, 3))
    return Model(layout, words, pairs, discounts, min(max(once / max(1, once + 2 * twice), 0.1), 0.9))


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of whole texts, about ``PART_TOKENS`` at a time."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            held.append(tokens(chunk)[0])
            size += len(held[-1])
            if size >= PART_TOKENS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probability of every text under a model of the texts that are not ``held_out``.

    One row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Words are
    compared without regard to ASCII case, and every text has an end token, so null and empty texts have one
    token. ``base_score`` uses smoothed word frequencies only. Rows that repeat are counted each time. With no
    training text every known count is 0 and ``score`` equals ``base_score``. Other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    model = train(texts.where("not held_out"))
    train_tokens = model.layout.tokens if model else 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text"), 1 << 22):
                n = len(chunk.offsets) - 1
                if model:
                    scores = model.score(chunk)
                else:
                    zero = np.zeros(n)
                    scores = {"n_tokens": np.diff(tokens(chunk)[1]), "n_known": zero.astype(np.int64), "base_score": zero, "score": zero}
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(chunk.first, n), "held_out": batch.column("held_out").slice(chunk.first, n),
                    "n_tokens": pa.array(scores["n_tokens"]), "n_known": pa.array(scores["n_known"]), "train_tokens": pa.array(np.full(n, train_tokens)),
                    "base_score": pa.array(scores["base_score"]), "score": pa.array(scores["score"])})

    return texts.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
