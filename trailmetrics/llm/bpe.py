"""Byte-level BPE encoding and decoding with a public vocabulary file.

The merges of one piece of text are found with a segment tree over the ranks of its adjacent pairs.
The root holds the leftmost pair of the lowest rank; a merge changes three leaves and the nodes above
them, so a piece of n bytes takes n log n steps however long it is.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
BATCH_CHARACTERS = 1 << 20
MERGED_BYTES = 1 << 16
REMEMBERED_PIECES = 500_000
LONG_PIECE = 40
_NEVER = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in vocabulary files: printable ones for themselves, the others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    #: How text is cut into pieces before merging; merges never cross pieces.
    PIECES = r" ?\p{L}++| ?\p{N}++|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        self.byte_ids = np.zeros(256, np.int64)
        for token, i in ids.items():
            self.token_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
            if len(token) == 1:
                self.byte_ids[letters[token]] = i
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in spec["model"]["merges"]]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        keys = np.array([ids[a] * len(self.token_bytes) + ids[b] for a, b in pairs], np.int64)
        self.pair_keys, self.pair_ranks = np.unique(keys, return_index=True)
        self.pairs = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        self.find_pieces = regex.compile(self.PIECES).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]
        self.special_ids = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self.known = dict(self.special_ids)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of adjacent symbols; ``_NEVER`` where they don't merge or one is missing (-1)."""
        keys = left * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right >= 0), self.pair_ranks[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (little-endian 32-bit integers) of pieces of like length, all merged in step.

        Each piece has its own segment tree, one row of ``tree``; every round merges the pair at each root.
        """
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        width = 1 << int(lengths.max() - 1).bit_length() if lengths.max() > 1 else 1
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :-1][filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NEVER, np.int64)

        def leaves(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == _NEVER, _NEVER, rank * width + at)

        tree[:, width:] = leaves(self._ranks(symbols[:, :-1], symbols[:, 1:]), np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != _NEVER)
        while len(rows):
            best = tree[rows, 1]
            i = best & (width - 1)
            j = after[rows, i]
            k = after[rows, j]
            h = before[rows, i]
            symbols[rows, i] = self.merged[best // width]
            symbols[rows, j] = -1
            after[rows, i] = k
            inner = k <= width
            before[rows[inner], k[inner]] = i[inner]
            k = np.minimum(k, width)
            previous = np.maximum(h, 0)
            left = leaves(np.where(h >= 0, self._ranks(symbols[rows, previous], symbols[rows, i]), _NEVER), previous)
            tree[rows, width + j] = _NEVER
            tree[rows, width + i] = leaves(self._ranks(symbols[rows, i], symbols[rows, k]), i)
            tree[rows[h >= 0], width + h[h >= 0]] = left[h >= 0]
            for changed in (j, i, previous):
                node = (width + changed) // 2
                while node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node // 2
            rows = rows[tree[rows, 1] != _NEVER]
        symbols = symbols[:, :-1]
        left_over = symbols >= 0
        ids = symbols[left_over].astype("<u4").tobytes()
        ends = 4 * np.cumsum(left_over.sum(axis=1))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        """``merge`` for one long piece: plain lists are faster than arrays of a single row."""
        symbols = self.byte_ids[np.frombuffer(piece, np.uint8)]
        n = len(symbols)
        width = 1 << (n - 1).bit_length()
        ranks = np.append(self._ranks(symbols[:-1], symbols[1:]), _NEVER)
        level = np.full(width, _NEVER, np.int64)
        level[:n] = np.where(ranks == _NEVER, _NEVER, ranks * width + np.arange(n))
        levels = [level]
        while len(level) > 1:
            level = level.reshape(-1, 2).min(axis=1)
            levels.append(level)
        tree = [_NEVER, *np.concatenate(levels[::-1]).tolist()]
        symbols, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        pairs, vocabulary = self.pairs, len(self.token_bytes)

        def update(leaf: int, right: int) -> None:
            rank = pairs.get(symbols[leaf] * vocabulary + symbols[right]) if 0 <= right < n else None
            value = _NEVER if rank is None else rank * width + leaf
            node = width + leaf
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while (best := tree[1]) != _NEVER:
            i = best & (width - 1)
            j = after[i]
            symbols[i], symbols[j] = int(self.merged[best // width]), -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
            update(j, -1)
            update(i, k)
            if before[i] >= 0:
                update(before[i], i)
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Merge new pieces in groups of like length and remember their ids."""
        groups: dict[int, list[str]] = {}
        for piece in pieces:
            groups.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for bits, group in groups.items():
            if bits > 8:
                self.known.update((p, self.merge_long(p.encode())) for p in group)
                continue
            step = MERGED_BYTES >> bits
            for at in range(0, len(group), step):
                some = group[at:at + step]
                self.known.update(zip(some, self.merge([p.encode() for p in some])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """All token ids of each text as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(self.special_ids)
        pieces = [[piece for part in self.cut_special(text) for piece in ([part] if part in self.special else self.find_pieces(part))]
                  for text in texts]
        new = set().union(*pieces) - self.known.keys()
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, p)) for p in pieces]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Document ids and texts, about ``BATCH_CHARACTERS`` at a time; null counts as empty."""
    for batch in batches:
        texts: list[str] = []
        first = held = 0
        for row, text in enumerate(batch.column("text")):
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held >= BATCH_CHARACTERS or row == batch.num_rows - 1:
                yield batch.column("doc_id").slice(first, len(texts)), texts
                texts, first, held = [], row + 1, 0


_loaded: dict[str, ByteBpe] = {}


def _coder(docs: DataFrame, tokenizer_dir: str | None) -> Callable[[], ByteBpe]:
    """Read the vocabulary on the driver and send it to the tasks, which build the coder once per worker."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    digest = hashlib.sha256(vocabulary.encode()).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def load() -> ByteBpe:
        if digest not in _loaded:
            _loaded[digest] = ByteBpe(sent.value)
        return _loaded[digest]

    return load


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None,
                     digests: bool = False, decoded: bool = False) -> DataFrame:
    """Token ids of every text: ``doc_id, n_tokens, ids``; ``ids`` holds little-endian 32-bit integers.

    Special tokens written out in a text become their own ids. With ``digests``, the ids are decoded again and
    ``ids_sha256, decoded_sha256`` (lowercase hex) stand in place of ``ids``; with ``decoded``, ``decoded_sha256``
    stands beside ``ids``. Null and empty texts have no tokens. One row per input row, repeated rows included;
    other input columns are ignored.
    """
    load = _coder(docs, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load()
        for ids_of, texts in _text_batches(batches):
            ids = bpe.encode(texts)
            columns = {"doc_id": ids_of, "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
            if digests:
                columns["ids_sha256"] = pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string())
            else:
                columns["ids"] = pa.array(ids, pa.binary())
            if digests or decoded:
                columns["decoded_sha256"] = pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string())
            yield pa.record_batch(columns)

    kind = ("ids_sha256 string" if digests else "ids binary") + (", decoded_sha256 string" if digests or decoded else "")
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"doc_id bigint, n_tokens bigint, {kind}")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, text`` from the ``doc_id, ids`` of ``encode_documents``; null ids give an empty text."""
    load = _coder(encoded, tokenizer_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load()
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "text": pa.array([bpe.decode(i.as_py() or b"") for i in batch.column("ids")], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, text string")
