"""Align the tokens of two tokenizers over the same text and count which ids meet in a corpus.

Two tokenizations of one text are two ascending lists of byte ends. Where both lists hold the same end, a group
of tokens closes. Most stretches are one-to-one: both lists agree entry by entry at some shift between their
indexes. The aligner compares ever longer slices at the current shift to jump such a run, walks both lists only
through the irregular group that follows, and goes on with the shift found there.

No token of either vocabulary reaches from a word into the blank or line break after it. Texts are cut there into
stretches; a worker tokenizes and aligns all new stretches of a batch as one long text and remembers them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level vocabulary cuts text before merging.
BYTE_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space; the class without blank and line break, after which tokens may go on.
_WIDE = "\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES, _INNER = f"\t-\r {_WIDE}", f"\t\x0b-\r{_WIDE}"
STRETCH = re.compile(f"[{_SPACES}]++[^{_SPACES}]*+(?:[{_INNER}][{_SPACES}]*+[^{_SPACES}]*+)*+")
_CROSSING = re.compile(f"[^{_SPACES}▁][▁\n]")
BATCH_CHARACTERS = 1 << 20
REMEMBERED_STRETCHES = 400_000
#: The vocabularies allow only so many overlapping pairs; up to this many (40 bytes each) are sent to all executors, more are joined by a shuffle.
SENT_PAIRS = 1_000_000


def align_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups close in two ascending lists of ends with the same last one: the tokens of each list used so far."""
    used_a: list[int] = []
    used_b: list[int] = []
    i = j = 0
    while i < len(a):
        step, growing = 1, True
        while step:
            if i + step <= len(a) and a[i:i + step] == b[j:j + step]:
                used_a.extend(range(i + 1, i + step + 1))
                used_b.extend(range(j + 1, j + step + 1))
                i, j = i + step, j + step
                step = 2 * step if growing else step // 2
            else:
                step, growing = step // 2, False
        if i < len(a):
            while a[i] != b[j]:
                if a[i] < b[j]:
                    i += 1
                else:
                    j += 1
            i, j = i + 1, j + 1
            used_a.append(i)
            used_b.append(j)
    return used_a, used_b


class PairAligner:
    """Both tokenizers of a worker, and what it knows about stretches of text.

    A stretch has a number, under which ``groups`` holds its ids as text, and ``sizes`` its tokens of each kind, groups and links.
    ``links`` holds the id pairs of all stretches, one after another: the first id times the number of pieces plus the second.
    """

    def __init__(self, ranks: bytes, model: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_encoder = tiktoken.Encoding("bytes", pat_str=BYTE_PIECES, mergeable_ranks=table, special_tokens={})
        self.piece_encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = self.piece_encoder.piece_size()
        pieces = [self.piece_encoder.id_to_piece(i) for i in range(self.pieces)]
        if any(map(_CROSSING.search, pieces)):
            raise ValueError("the piece vocabulary has tokens that reach over the end of a word")
        self.token_bytes = (sorted(table, key=table.__getitem__),
                            [bytes([int(p[3:5], 16)]) if self.piece_encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.token_sizes = [np.array(list(map(len, tokens))) for tokens in self.token_bytes]
        self.digits = list(map(str, range(max(map(len, self.token_bytes)))))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.broken: set[int] = set()
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int32)
        self.links = np.zeros(0, np.int64)

    def _align(self, stretches: list[str]) -> Iterator[tuple[list[str], list[str], np.ndarray, np.ndarray]]:
        """Tokenize and align stretches as one text: themselves, their groups, sizes and links.

        Halves are tried apart if a tokenizer changes the text; a single such stretch has no tokens."""
        joined = "".join(stretches)
        ids = self.byte_encoder.encode_ordinary(joined), self.piece_encoder.encode("a" + joined, num_threads=1)[1:]
        data = joined.encode()
        if any(b"".join(map(tokens.__getitem__, i)) != data for tokens, i in zip(self.token_bytes, ids)):
            if len(stretches) == 1:
                yield stretches, [""], np.zeros((1, 4), np.int32), np.zeros(0, np.int64)
            else:
                yield from self._align(stretches[:len(stretches) // 2])
                yield from self._align(stretches[len(stretches) // 2:])
            return
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.token_sizes, ids)]
        used_a, used_b = align_ends(*(e.tolist() for e in ends))
        digits_a, digits_b = (list(map(self.digits.__getitem__, i)) for i in ids)
        groups, a, b = [], 0, 0
        for next_a, next_b in zip(used_a, used_b):
            groups.append(f"{digits_a[a] if next_a == a + 1 else ','.join(digits_a[a:next_a])}|{digits_b[b] if next_b == b + 1 else ','.join(digits_b[b:next_b])}")
            a, b = next_a, next_b
        # Between neighbouring ends of either kind lies one pair of overlapping tokens.
        is_end = np.zeros(len(data) + 1, bool)
        is_end[ends[0]] = is_end[ends[1]] = True
        steps = np.flatnonzero(is_end)
        links = np.array(ids[0])[np.searchsorted(ends[0], steps)] * self.pieces + np.array(ids[1])[np.searchsorted(ends[1], steps)]
        cuts = np.cumsum([len(s.encode()) for s in stretches])
        last = np.stack([np.searchsorted(e, cuts, "right") for e in (*ends, ends[0][np.array(used_a) - 1], steps)], axis=1)
        text = ";".join(groups)
        places = np.cumsum([0, *map(len, groups)]) + np.arange(len(groups) + 1)
        at = [0, *places[last[:, 2]].tolist()]
        yield stretches, [text[x:y - 1] for x, y in zip(at, at[1:])], np.diff(last, axis=0, prepend=0).astype(np.int32), links

    def stretches_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the stretches of all texts, one text after another, and where each text starts, and the end."""
        if len(self.known) > REMEMBERED_STRETCHES:
            self.forget()
        found = [STRETCH.findall(" " + text) if text else [] for text in texts]
        stretches = list(chain.from_iterable(found))
        numbers = list(map(self.known.get, stretches))
        if None in numbers:
            self._learn({s for s, number in zip(stretches, numbers) if number is None})
            numbers = list(map(self.known.__getitem__, stretches))
        return np.array(numbers, np.int64), np.cumsum([0, *map(len, found)])

    def _learn(self, new: set[str]) -> None:
        inner = [s for s in new if not s[-1].isspace()]
        learned = [part for some in [inner, *([s] for s in new if s[-1].isspace())] if some for part in self._align(some)]
        for stretches, groups, _, _ in learned:
            first = len(self.groups)
            self.known.update(zip(stretches, range(first, first + len(stretches))))
            self.groups += groups
            if not groups[0]:
                self.broken.add(first)
        self.sizes = np.concatenate([self.sizes, *(part[2] for part in learned)])
        self.links = np.concatenate([self.links, *(part[3] for part in learned)])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], pa.Array]:
        """Sizes, groups and links of each text; none where a tokenizer doesn't give the text back."""
        numbers, starts = self.stretches_of(texts)
        if self.broken:
            lost = np.isin(numbers, list(self.broken))
            sound = np.repeat(np.diff(np.concatenate([[0], np.cumsum(lost)])[starts]) == 0, np.diff(starts))
            starts = np.concatenate([[0], np.cumsum(sound)])[starts]
            numbers = numbers[sound]
        sizes = np.diff(np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(self.sizes[numbers], axis=0, dtype=np.int64)])[starts], axis=0)
        groups = [";".join(map(self.groups.__getitem__, numbers[a:b].tolist())) for a, b in zip(starts, starts[1:])]
        lengths = self.sizes[numbers, 3].astype(np.int64)
        first = (np.cumsum(self.sizes[:, 3], dtype=np.int64) - self.sizes[:, 3])[numbers]
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return sizes, groups, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[:, 3])]).astype(np.int32)), pa.array(self.links[at]))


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


_loaded: dict[str, PairAligner] = {}


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None, digests: bool = False) -> DataFrame:
    """Token groups of every text under both vocabularies: ``doc_id, n_a, n_b, n_groups, n_links, groups, links``.

    These are the tokens of each kind, the groups, the overlapping token pairs, the groups as ``a1,a2|b1;a3|b2,b3``
    (with ``digests`` its SHA-256 in lowercase hex, or an empty string) and the pairs as integers, from which
    ``pair_ids`` gets the ids back. Strings of special tokens are plain text. Null and empty texts, and those that a
    tokenizer doesn't give back unchanged, have no tokens: zeros and empty values. One row per input row, repeated
    rows included. Other input columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    digest = hashlib.sha256(b"".join(files)).hexdigest()
    sent = docs.sparkSession.sparkContext.broadcast(tuple(files))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _loaded:
            _loaded[digest] = PairAligner(*sent.value)
        for ids, texts in _text_batches(batches):
            sizes, groups, links = _loaded[digest].align(texts)
            if digests:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            yield pa.record_batch([ids, *map(pa.array, sizes.T), pa.array(groups, pa.string()), links], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(align, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, links array<bigint>")


def pair_ids(link: Column, tokenizer_dir: str | None = None) -> Column:
    """The two ids of a link, as a struct of ``a`` and ``b``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path).piece_size()
    return F.struct(F.floor(link / pieces).alias("a"), (link % pieces).alias("b"))


def pair_standing(aligned: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How often two ids overlap in a corpus: ``link, n, best``; ``best`` says that no other first id meets the second more often."""
    totals = write_and_read(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")), "token-pairs")
    piece = pair_ids(F.col("link"), tokenizer_dir)["b"].alias("piece")
    most = totals.groupBy(piece).agg(F.max("n").alias("most"))
    return totals.select("link", "n", piece).join(most, "piece").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """``align_documents`` with digests, and how the links of each text stand in the corpus.

    In place of ``links`` come ``n_best``, the links that are the most frequent one of their second id, and
    ``count_sum``, the corpus-wide counts of all its links added up.
    """
    aligned = align_documents(docs, id_col, text_col, tokenizer_dir, digests=True)
    aligned = write_and_read(aligned.withColumn("row", F.monotonically_increasing_id()), "token-groups")
    standing = write_and_read(pair_standing(aligned, tokenizer_dir), "token-pairs")
    if standing.count() <= SENT_PAIRS:
        standing = F.broadcast(standing)
    sums = aligned.select("row", F.explode("links").alias("link")).join(standing, "link").groupBy("row").agg(
        F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    report = aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
    return report.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
