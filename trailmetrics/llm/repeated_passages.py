"""Remove passages that repeat anywhere in a corpus, byte by byte.

Every stretch of ``length`` bytes has an anchor, the smallest hash of the short strings in it, so equal
stretches have equal anchors. Neighbouring stretches with one anchor form a span. Spans that occur twice are
repeated as a whole, which settles copies of any number without comparing them. The remaining spans meet by
anchor: an enhanced suffix array of each group is scanned for intervals of suffixes with a long common prefix,
and intervals whose occurrences are preceded by different bytes are the maximal repeats, with all their
occurrences. Anchors with very many different spans are dealt further by the hash of each stretch, so no group
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read
from trailmetrics.llm.wordhash import Chunk, mix, powers, text_chunks

REPEATED_BYTES = 400
ANCHOR_BYTES = 64
#: Groups with more or longer spans are dealt by the hash of each stretch.
GROUP_SPANS, SPAN_STRETCHES = 200, 1000
DEAL_STRETCHES = 2_000_000
_BASE = 0xA24BAED4963EE407
_INVERSE = pow(_BASE, -1, 1 << 64)


def stretch_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in ``data``."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(_INVERSE, n)[:n - length + 1])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def find_spans(chunk: Chunk, length: int) -> dict[str, np.ndarray]:
    """The spans of each text: ``row, first, stretches, anchor, span`` (its hash) and ``twice``, whether it may repeat in itself."""
    data, offsets = chunk.data, chunk.offsets
    n = len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return {"row": none, "first": none, "stretches": none, "anchor": none.astype(np.uint64), "span": none.astype(np.uint64), "twice": none.astype(bool)}
    short = stretch_hashes(data, ANCHOR_BYTES)
    anchors = _sliding_min(short, length - ANCHOR_BYTES + 1)
    long_texts = np.flatnonzero(np.diff(offsets) >= length)
    marks = np.zeros(n + 1, np.int8)
    marks[offsets[long_texts]] += 1
    marks[offsets[long_texts + 1] - length + 1] -= 1
    inside = np.cumsum(marks)[:len(anchors)] > 0
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    new[offsets[long_texts]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(anchors))
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    anchor = anchors[starts]
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    span = mix((total[ends - 1 + length] - total[starts]) * powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))
    known = np.unique(anchor)
    held = short[short <= known[-1]] if len(known) else short[:0]
    at = np.minimum(np.searchsorted(known, held), max(0, len(known) - 1))
    counts = np.bincount(at[known[at] == held], minlength=len(known)) if len(known) else np.zeros(0, np.int64)
    row = np.searchsorted(offsets, starts, "right") - 1
    return {"row": row, "first": starts - offsets[row], "stretches": ends - starts, "anchor": anchor, "span": span,
            "twice": counts[np.searchsorted(known, anchor)] > 1}


def _intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of the common-prefix tree by a stack scan: first and last suffix, and the length they share."""
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][1] > shared:
            first, length = stack.pop()
            yield first, i, length
        if shared and (not stack or stack[-1][1] < shared):
            stack.append((first, shared))


def maximal_repeats(pieces: list[bytes], length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Maximal repeats of at least ``length`` bytes: the positions of all occurrences in the joined pieces, and the size.

    Pieces are joined by a byte that UTF-8 never uses; they have at least ``length`` bytes each.
    """
    sizes = np.array([len(p) for p in pieces])
    width = int(sizes.max()) + 1
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff" * width, np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(counts.sum()) + np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    order = np.argsort(suffixes.view(f"V{width}").ravel(), kind="stable")
    suffixes, at, piece = suffixes[order], at[order], piece[order]
    left = np.where(at == starts[piece], -1 - at, data[at - 1])
    joined = (suffixes[1:, :length] == suffixes[:-1, :length]).all(axis=1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]]).astype(np.int8)))
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    for lo, hi in zip(edges[::2], edges[1::2]):
        if changes[hi] == changes[lo]:
            continue
        room = starts[piece[lo:hi + 1]] + sizes[piece[lo:hi + 1]] - at[lo:hi + 1]
        differs = suffixes[lo + 1:hi + 1] != suffixes[lo:hi]
        shared = np.minimum(np.where(differs.any(axis=1), differs.argmax(axis=1), width), np.minimum(room[1:], room[:-1]))
        for first, last, size in _intervals(shared.tolist()):
            if changes[lo + last] != changes[lo + first]:
                yield at[lo + first:lo + last + 1], size


def _runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _document() -> Column:
    return F.struct("doc_id", "text_hash")


_RANGES = "doc_id bigint, text_hash bigint, ranges array<struct<start: int, end: int>>"


def repeated_ranges(docs: DataFrame, length: int = REPEATED_BYTES) -> DataFrame:
    """Byte ranges that repeat, from ``doc_id, text_hash, text``: ``doc_id, text_hash, ranges``; a document may have
    several rows and ranges may overlap."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found = find_spans(chunk, length)
                row = pa.array(chunk.first + found["row"])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(row), "text_hash": batch.column("text_hash").take(row),
                    "first": pa.array(found["first"].astype(np.int32)), "stretches": pa.array(found["stretches"].astype(np.int32)),
                    "anchor": pa.array(found["anchor"].view(np.int64)), "span": pa.array(found["span"].view(np.int64)), "twice": pa.array(found["twice"])})

    found = write_and_read(docs.mapInArrow(
        spans, "doc_id bigint, text_hash bigint, first int, stretches int, anchor bigint, span bigint, twice boolean"), "repeat-spans")
    distinct = found.groupBy("anchor", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first")).alias("owner"), F.max("stretches").alias("stretches"), F.max("twice").alias("twice"))
    distinct = write_and_read(distinct, "repeat-distinct")
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("spans"), F.min("n").alias("least"), F.max("twice").alias("any_twice"), F.max("stretches").alias("longest"))
    groups = groups.where((F.col("least") == 1) & ((F.col("spans") > 1) | F.col("any_twice")))
    large = (F.col("spans") > GROUP_SPANS) | (F.col("longest") > SPAN_STRETCHES)
    asked = distinct.join(groups.select("anchor", large.alias("large"), F.ceil(F.col("spans") * F.col("longest") / DEAL_STRETCHES).alias("deals")), "anchor").select(
        F.struct("owner.doc_id", "owner.text_hash").alias("document"), "owner.first", "stretches", "anchor", "large", "deals")
    piece = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("stretches") + F.lit(length - 1))
    owners = docs.select(_document().alias("document"), "text")
    pieces = write_and_read(owners.join(asked, "document").select(
        "document.doc_id", "document.text_hash", "first", "anchor", "large", "deals", piece.alias("piece")).dropDuplicates(["doc_id", "text_hash", "first"]), "repeat-pieces")

    def ranges(table: pa.Table, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """One row for each piece that has ranges; ``at`` says whose they are and ascends."""
        pieces, begins = np.unique(at, return_index=True)
        first = table.column("first").to_numpy()[at]
        pairs = pa.StructArray.from_arrays([pa.array((first + x).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(at)).astype(np.int32)), pairs)
        return pa.table({"doc_id": table.column("doc_id").take(pieces), "text_hash": table.column("text_hash").take(pieces), "ranges": lists})

    def scan_groups(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchors = table.column("anchor").to_numpy()
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        found = []
        for lo, hi in zip([0, *cuts], [*cuts, len(table)]):
            held = table.column("piece").slice(lo, hi - lo).to_pylist()
            starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in held])])
            change = np.zeros(starts[-1] + 1, np.int64)
            for at, size in maximal_repeats(held, length):
                np.add.at(change, at, 1)
                np.add.at(change, at + size, -1)
            a, b = _runs(np.cumsum(change) > 0)
            at = np.searchsorted(starts, a, "right") - 1
            found.append((lo + at, a - starts[at], b - starts[at]))
        return ranges(table, *(np.concatenate(x) for x in zip(*found)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of spans in large groups, dealt by their hashes."""
        for batch in batches:
            for row in range(batch.num_rows):
                hashes = stretch_hashes(np.frombuffer(batch.column("piece")[row].as_buffer(), np.uint8), length)
                place = hashes % np.uint64(batch.column("deals")[row].as_py())
                parts = np.unique(place)
                one = batch.slice(row, 1).select(["doc_id", "text_hash", "first", "anchor"])
                yield pa.record_batch([*one.take(pa.array(np.zeros(len(parts), np.int64))).columns, pa.array(parts.astype(np.int64)),
                                       pa.array([hashes[place == p].tobytes() for p in parts], pa.binary()),
                                       pa.array([np.flatnonzero(place == p).astype(np.int32).tobytes() for p in parts], pa.binary())],
                                      ["doc_id", "text_hash", "first", "anchor", "part", "hashes", "at"])

    def count_stretches(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in table.column("hashes")]
        owner = np.repeat(np.arange(len(table)), list(map(len, hashes)))
        at = np.concatenate([np.frombuffer(a.as_buffer(), np.int32) for a in table.column("at")])
        _, group, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        repeated = counts[group] > 1
        owner, at = owner[repeated], at[repeated]
        new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
        last = np.append(new, len(at))[1:] - 1
        return ranges(table, owner[new], at[new], at[last] + length)

    whole = found.join(distinct.where("n > 1").select("anchor", "span"), ["anchor", "span"]).select(
        "doc_id", "text_hash", F.array(F.struct(F.col("first").alias("start"), (F.col("first") + F.col("stretches") + F.lit(length - 1)).alias("end"))).alias("ranges"))
    buckets = max(1, pieces.where("not large").count() // 2000)
    small = pieces.where("not large").drop("large", "deals").groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(scan_groups, _RANGES)
    dealt = pieces.where("large").mapInArrow(deal, "doc_id bigint, text_hash bigint, first int, anchor bigint, part bigint, hashes binary, at binary")
    return whole.union(small).union(dealt.groupBy("anchor", "part").applyInArrow(count_stretches, _RANGES))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEATED_BYTES) -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes found twice or more in the corpus.

    Texts are UTF-8 bytes; strings never cross documents, and occurrences in one document or overlapping ones
    count. One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept``, the last in binary, as a
    removed range may end inside a character. Null counts as empty. Rows that repeat id and text are
    occurrences of each other. Other input columns are ignored.
    """
    texts = _documents(docs, id_col, text_col)
    lists = repeated_ranges(texts, length).distinct().groupBy(_document().alias("document")).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    lists = write_and_read(lists, "repeat-ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data = (text.as_py() or "").encode()
                kept, done, removed, spans = [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                    if start > done or not spans:
                        kept.append(data[done:start])
                        spans += 1
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                rows.append((len(data), removed, spans, b"".join([*kept, data[done:]])))
            columns = list(zip(*rows)) if rows else [()] * 4
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.select("doc_id", "text", _document().alias("document")).join(lists, "document", "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
