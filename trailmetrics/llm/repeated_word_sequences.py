"""Remove word sequences that repeat anywhere in a corpus, by suffix trees over word suffixes.

Suffixes start at anchors: in every window of consecutive words, the short run of words with the smallest hash.
Equal windows have their anchors at the same place, so a repeated window is a repeat of an anchored suffix and of the
words before it. Suffixes are split by their first words into groups that fit into memory; groups that are still too
large are split by longer prefixes, up to a whole window, where a group is a repeat by itself. Each group becomes a
suffix tree, read off its sorted suffixes and the lengths they share with their neighbours. An internal node is a
string with several occurrences; the words that occurrences share before it extend it to the left. Nodes deep enough to
hold a window in this way are the maximal repeats, and their occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read
from trailmetrics.llm.wordhash import Chunk, mix, powers, split_words, text_chunks

WINDOW_WORDS = 35
PREFIX_WORDS = 10
#: Different suffixes of one prefix that are held in memory at once (about 1 kB each), and what a task takes together.
GROUP_SUFFIXES, TASK_SUFFIXES = 20_000, 20_000
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _run_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of words from the running totals of ``_totals``."""
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(total))[starts] + (ends - starts).astype(np.uint64))


def _totals(words: np.ndarray) -> np.ndarray:
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=total[1:])
    return total


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def find_suffixes(chunk: Chunk, window: int, prefix: int) -> dict[str, np.ndarray]:
    """The anchored suffixes of each text with the words around them that their windows cover.

    Gives ``row``; ``first`` and ``words``, the place of the first covered word in its text and their number; ``start`` and
    ``size``, the same in bytes; ``anchor``, the number of words before the suffix; and the hashes ``prefix`` and ``piece``.
    """
    words = split_words(chunk)
    n = len(words.hashes)
    if n < window:
        none = np.zeros(0, np.int64)
        return {name: none for name in ("row", "first", "words", "start", "size", "anchor", "prefix", "piece")}
    total = _totals(words.hashes)
    at = np.arange(n - prefix + 1)
    runs = _run_hashes(total, at, at + prefix)
    # The leftmost of the smallest hashes: their upper halves, followed by the place.
    anchors = _sliding_min((runs >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64), window - prefix + 1) & np.uint64(0xFFFFFFFF)
    anchors = anchors.astype(np.int64)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[:len(anchors)]
    inside = np.arange(len(anchors)) + window <= words.bounds[row + 1]
    new = inside.copy()
    new[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    end = last + window
    row, anchor = row[first], anchors[first]
    return {"row": row, "first": first - words.bounds[row], "words": end - first, "start": words.starts[first] - chunk.offsets[row],
            "size": words.ends[end - 1] - words.starts[first], "anchor": anchor - first, "prefix": runs[anchor].view(np.int64),
            "piece": mix(_run_hashes(total, first, end) + (anchor - first).astype(np.uint64)).view(np.int64)}


def _shared(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first words rows ``a`` and ``b`` of a matrix share. Zero stands for no word."""
    differs = (words[a] != words[b]) | (words[a] == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), words.shape[1])


def _lexical_order(words: np.ndarray, group: np.ndarray) -> np.ndarray:
    return np.lexsort([*words.T[::-1], group])


def maximal_repeats(prefix: np.ndarray, before: np.ndarray, after: np.ndarray, copies: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of the maximal repeats of at least ``window`` words around suffixes: rows, and the words before and after the suffix start.

    ``prefix`` says which tree a row belongs to. ``after`` holds numbers of the suffix's words in reading order, ``before`` those of
    the words before it, nearest first, both filled up with zeros. A row that stands for several ``copies`` repeats as a whole.
    """
    whole = np.flatnonzero(copies > 1)
    yield whole, (before[whole] > 0).sum(axis=1), (after[whole] > 0).sum(axis=1)
    if len(prefix) < 2:
        return
    leaves = _lexical_order(after, prefix)
    depths = np.where(prefix[leaves[1:]] == prefix[leaves[:-1]], _shared(after, leaves[1:], leaves[:-1]), 0)
    left_rank = np.empty(len(prefix), np.int64)
    left_rank[_lexical_order(before, np.zeros(len(prefix), np.int64))] = np.arange(len(prefix))
    for depth in np.unique(depths[depths >= window - before.shape[1]]).tolist():
        # Leaves between two shallower places are below one node; it is a node of this depth if its branches part there.
        node = np.concatenate([[0], np.cumsum(depths < depth)])
        branches = np.zeros(node[-1] + 1, bool)
        branches[node[1:][depths == depth]] = True
        held = np.flatnonzero(branches[node])
        order = held[np.lexsort([left_rank[leaves[held]], node[held]])]
        rows = leaves[order]
        extra = np.where(node[order[1:]] == node[order[:-1]], _shared(before, rows[1:], rows[:-1]), -1)
        longest = np.maximum(np.append(extra, -1), np.insert(extra, 0, -1))
        deep = longest + depth >= window
        yield rows[deep], longest[deep], np.full(deep.sum(), depth)


def _document() -> Column:
    return F.struct("doc_id", "text_hash")


_RANGES = "prefix bigint, piece bigint, start int, end int"


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, prefix: int = PREFIX_WORDS) -> DataFrame:
    """Where maximal repeats occur, from ``doc_id, text_hash, text``: ``doc_id, text_hash, start, end`` in words of the text.

    Ranges may overlap and repeat.
    """

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                found = find_suffixes(chunk, window, prefix)
                row = pa.array(chunk.first + found["row"])
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(row), "text_hash": batch.column("text_hash").take(row),
                                       **{c: pa.array(found[c].astype(np.int32)) for c in ("first", "start", "size")},
                                       **{c: pa.array(found[c].astype(np.int16)) for c in ("words", "anchor")},
                                       **{c: pa.array(found[c]) for c in ("prefix", "piece")}})

    found = write_and_read(docs.mapInArrow(
        suffixes, "doc_id bigint, text_hash bigint, first int, start int, size int, words smallint, anchor smallint, prefix bigint, piece bigint"), "suffixes")
    # Equal suffixes with equal words around them are one leaf; all its columns come from one of them.
    distinct = write_and_read(found.groupBy("prefix", "piece").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "text_hash", "start", "size", "anchor"))), "suffix-leaves")
    groups = distinct.groupBy("prefix").agg(F.sum("copies").alias("occurrences"), F.count("*").alias("leaves")).where("occurrences > 1")
    asked = distinct.join(groups.select("prefix", (F.col("leaves") > GROUP_SUFFIXES).alias("large")), "prefix")
    asked = asked.select(_document().alias("document"), "start", "size", "anchor", "prefix", "piece", "copies", "large")
    words = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size"))
    pieces = write_and_read(docs.select(_document().alias("document"), "text").join(asked, "document").select(
        "prefix", "piece", "anchor", "copies", "large", words.cast("string").alias("text")), "suffix-texts")

    def scan_trees(table: pa.Table) -> pa.Table:
        # Rows that repeat id and text were asked for more than once.
        order = np.lexsort([table.column(c).to_numpy() for c in ("piece", "prefix")])
        table = table.take(pa.array(order))
        keys = [table.column(c).to_numpy() for c in ("prefix", "piece")]
        table = table.filter(pa.array(np.append(True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]))))
        found = []
        for chunk in [*text_chunks(table.column("text"), 1 << 40)]:
            split = split_words(chunk)
            number = np.append(np.unique(split.hashes, return_inverse=True)[1] + 1, 0).astype(np.int32)
            anchor = table.column("anchor").to_numpy().astype(np.int64)
            middle = split.bounds[:-1] + anchor
            after = middle[:, None] + np.arange(window)
            before = middle[:, None] - 1 - np.arange(window - prefix)
            after = number[np.where(after < split.bounds[1:, None], after, -1)]
            before = number[np.where(before >= split.bounds[:-1, None], before, -1)]
            tree = np.unique(table.column("prefix").to_numpy(), return_inverse=True)[1]
            for rows, left, right in maximal_repeats(tree, before, after, table.column("copies").to_numpy(), window):
                found.append((rows, anchor[rows] - left, anchor[rows] + right))
        rows, start, end = (np.concatenate(x) for x in zip(*found))
        return pa.table({"prefix": table.column("prefix").take(pa.array(rows)), "piece": table.column("piece").take(pa.array(rows)),
                         "start": pa.array(start.astype(np.int32)), "end": pa.array(end.astype(np.int32))})

    def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every window around a suffix by the hash of all its words."""
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                split = split_words(chunk)
                counts = np.diff(split.bounds) - window + 1
                row = np.repeat(np.arange(len(counts)), counts)
                start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = split.bounds[row] + start
                hashes = _run_hashes(_totals(split.hashes), at, at + window)
                row = pa.array(chunk.first + row)
                yield pa.record_batch({**{c: batch.column(c).take(row) for c in ("prefix", "piece", "copies")},
                                       "start": pa.array(start.astype(np.int32)), "words": pa.array(hashes.view(np.int64))})

    small = pieces.where("not large").drop("large")
    tasks = max(1, small.count() // TASK_SUFFIXES)
    trees = small.groupBy(F.pmod("prefix", F.lit(tasks))).applyInArrow(scan_trees, _RANGES)
    long = pieces.where("large").dropDuplicates(["prefix", "piece"]).mapInArrow(whole_windows, "prefix bigint, piece bigint, copies bigint, start int, words bigint")
    repeated = long.groupBy("prefix", "words").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    nodes = long.join(repeated, ["prefix", "words"]).select("prefix", "piece", "start", (F.col("start") + window).alias("end"))
    ranges = trees.union(nodes)
    return found.select("doc_id", "text_hash", "first", "prefix", "piece").join(ranges, ["prefix", "piece"]).select(
        "doc_id", "text_hash", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))


def remove_repeated_sequences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS,
                              prefix: int = PREFIX_WORDS) -> DataFrame:
    """Every text without the words that lie in a sequence of ``window`` words found twice or more in the corpus.

    Words are runs of characters other than white space; sequences never cross documents, and occurrences in one
    document or overlapping ones count. One row per input row: ``doc_id, n_words, n_removed, kept``, the last with its
    words joined by one blank. Null counts as empty. Rows that repeat id and text are occurrences of each other. Other
    input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    lists = repeated_ranges(texts, window, prefix).groupBy(_document().alias("document")).agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    lists = write_and_read(lists, "repeated-sequences")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                words = text.as_py().encode().split()
                kept, done = [], 0
                for start, end in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                    kept += words[done:start]
                    done = max(done, end)
                kept += words[done:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            sizes, removed, texts = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "kept": pa.array(texts, pa.binary()).cast(pa.string())})

    joined = texts.select("doc_id", "text", _document().alias("document")).join(lists, "document", "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
