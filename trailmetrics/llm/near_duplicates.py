"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts with equal shingle sets are one class from the start, so copies cost nothing later.
Every class gets one MinHash signature per tree. Each tree is a sorted order of its
signatures, and the candidates of a class are the neighbours that share the longest prefix
with it: dense regions need a deep prefix, sparse ones a short one. A small sketch beside
each signature drops most false candidates where they are found. The rest is settled on the
full shingle sets: in every round each group of linked classes checks its candidate link to
the smallest neighbouring group, until no candidate joins two groups.

Where many different texts follow one template, no order separates those that are alike enough
from those that are not quite. Such crowded regions are then searched exactly: two texts can only
be linked if they share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read
from trailmetrics.llm.wordhash import LOWER_ASCII, Chunk, mix, split_words, text_chunks

SKETCH_HASHES = 64
RARITY_BITS = 20


@dataclass(frozen=True)
class ForestSettings:
    """``trees`` sorted orders of ``depth`` MinHash values; runs of at most ``region`` classes that
    share a prefix are compared in full, longer ones along their order. Where more than ``region``
    classes share ``crowd_depth`` values, the links between their groups are searched exactly."""

    trees: int = 16
    depth: int = 8
    region: int = 8
    crowd_depth: int = 5
    sketch_share: float = 0.6


def shingle_hashes(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles of each text of a chunk, and where each text's begin.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = split_words(chunk, LOWER_ASCII)
    counts = np.diff(words.bounds)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], shingles)
    length = np.repeat(np.minimum(counts, size), shingles)
    hashes = length.astype(np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        hashes = np.where(length > k, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), hashes)
    return hashes, bounds


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each chunk of texts: its first row and the sorted distinct shingle hashes of each text."""
    for chunk in text_chunks(texts):
        hashes, bounds = shingle_hashes(chunk, size)
        yield chunk.first, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values of every non-empty set, as an array of one row per set."""
    rng = np.random.default_rng(20240301)
    flip = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    factor = rng.integers(0, 1 << 63, count, dtype=np.uint64) | np.uint64(1)
    hashes = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), count), np.uint64)
    for k in range(count):
        out[:, k] = np.minimum.reduceat((hashes ^ flip[k]) * factor[k], starts)
    return mix(out)


def _set_key(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(), mix(shingles).sum()], ">u8").tobytes()


def _signed(docs: DataFrame, size: int, settings: ForestSettings) -> DataFrame:
    """One row per document: its set size, the key of its set, and its signature (both null when empty)."""
    values = settings.trees * settings.depth

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), size):
                full = [i for i, s in enumerate(sets) if len(s)]
                signature: list[bytes | None] = [None] * len(sets)
                key: list[bytes | None] = [None] * len(sets)
                if full:
                    held = [sets[i] for i in full]
                    hashes = min_hashes(held, values + SKETCH_HASHES)
                    trees = (hashes[:, :values] >> np.uint64(48)).astype(">u2")
                    sketch = np.packbits((hashes[:, values:, None] >> np.arange(2, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).reshape(len(full), -1), axis=1)
                    for row, i in enumerate(full):
                        signature[i] = sketch[row].tobytes() + trees[row].tobytes()
                        key[i] = _set_key(held[row])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(sets)),
                    "text_hash": batch.column("text_hash").slice(first, len(sets)),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array(key, pa.binary()),
                    "signature": pa.array(signature, pa.binary()),
                })

    return docs.mapInArrow(sign, "doc_id bigint, text_hash bigint, n_shingles bigint, set_key binary, signature binary")


def neighbour_pairs(keys: np.ndarray, sketches: np.ndarray, settings: ForestSettings) -> tuple[np.ndarray, np.ndarray]:
    """Candidate pairs (positions) among rows of one tree, sorted by ``keys`` (rows x depth).

    For each region, the shallowest prefix that at most ``region`` rows share; rows that share
    even the full depth with more are compared with the ``region`` rows after them.
    """
    n = len(keys)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shared = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1)
    left, right = [], []
    open_rows = np.ones(n, bool)
    for depth in range(2, settings.depth + 1):
        run = np.concatenate([[0], np.cumsum(shared < depth)])
        small = np.bincount(run)[run] <= settings.region
        chosen = open_rows & (small | (depth == settings.depth))
        for step in range(1, settings.region + 1):
            at = np.flatnonzero(chosen[:-step] & (run[step:] == run[:-step]))
            left.append(at)
            right.append(at + step)
        open_rows &= ~small
    a, b = np.concatenate(left), np.concatenate(right)
    same = np.zeros(len(a), np.uint8)
    differs = sketches[a] ^ sketches[b]
    differs = (differs | differs >> 1) & 0x55
    same = SKETCH_HASHES - np.bitwise_count(differs).sum(axis=1, dtype=np.int64)
    alike = same >= settings.sketch_share * SKETCH_HASHES
    return a[alike], b[alike]


def crowded_rows(keys: np.ndarray, settings: ForestSettings) -> np.ndarray:
    """Positions of the rows of one sorted tree whose first ``crowd_depth`` values more than ``region`` rows share."""
    shared = (keys[1:, :settings.crowd_depth] == keys[:-1, :settings.crowd_depth]).all(axis=1)
    run = np.concatenate([[0], np.cumsum(~shared)])
    return np.flatnonzero(np.bincount(run)[run] > settings.region)


def _forest_links(classes: DataFrame, settings: ForestSettings) -> tuple[DataFrame, DataFrame]:
    """Candidate links ``(a, b)`` with a < b between classes, from all trees, and the crowded runs ``(set_key, run)``."""
    width = 2 * settings.depth
    sketch_bytes = SKETCH_HASHES // 4
    rows = classes.select(
        "set_key", F.substring("signature", 1, sketch_bytes).alias("sketch"),
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(settings.trees - 1)), lambda t: F.substring(
            F.col("signature"), t * width + sketch_bytes + 1, F.lit(width)))).alias("tree", "prefix"),
    )
    order = ["tree", "prefix", "set_key"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    edge = 2 * settings.region

    def links(table: pa.Table) -> pa.Table:
        """Candidate links ``a, b`` between rows of a sorted table, and its crowded rows ``a`` with their ``run``."""
        tree = table.column("tree").to_numpy()
        prefixes = np.frombuffer(b"".join(table.column("prefix").to_pylist()), ">u2").reshape(len(tree), -1)
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(tree), -1)
        cuts = np.flatnonzero(tree[1:] != tree[:-1]) + 1
        parts = list(zip([0, *cuts], [*cuts, len(tree)]))
        found = [tuple(lo + at for at in neighbour_pairs(prefixes[lo:hi], sketches[lo:hi], settings)) for lo, hi in parts]
        a, b = (np.concatenate(x) for x in zip(*found))
        crowded = np.concatenate([lo + crowded_rows(prefixes[lo:hi], settings) for lo, hi in parts])
        runs = [bytes([tree[at]]) + prefixes[at, :settings.crowd_depth].tobytes() for at in crowded]
        keys = table.column("set_key")
        return pa.table({
            "a": pa.chunked_array([*keys.take(a).chunks, *keys.take(crowded).chunks], pa.binary()),
            "b": pa.chunked_array([*keys.take(b).chunks, pa.nulls(len(crowded), pa.binary())], pa.binary()),
            "run": pa.chunked_array([pa.nulls(len(a), pa.binary()), pa.array(runs, pa.binary())], pa.binary()),
        })

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside this part of the order, and its first and last rows for the seams between parts."""
        part = TaskContext.get().partitionId()
        first = last = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                first = table if first is None else pa.concat_tables([first, table.slice(0, edge)])
                first = first.slice(0, edge)
                table = table if last is None else pa.concat_tables([last, table])
                yield from _as_batches(links(table), _SCANNED)
                last = table.slice(max(0, len(table) - edge))
        if first is not None:
            for seam, rows in ((part, first), (part + 1, last)):
                yield from _as_batches(rows.append_column("seam", pa.array([seam] * len(rows), pa.int32())), _SCANNED)

    def join_seam(table: pa.Table) -> pa.Table:
        return links(table.sort_by([(c, "ascending") for c in order]))

    found = write_and_read(ordered.mapInArrow(
        scan, "a binary, b binary, run binary, seam int, tree int, prefix binary, set_key binary, sketch binary"), "forest-links")
    across = found.where("seam is not null").groupBy("seam").applyInArrow(join_seam, "a binary, b binary, run binary")
    either = found.where("seam is null").select("a", "b", "run").union(across)
    pairs = either.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs, either.where("run is not null").select(F.col("a").alias("set_key"), "run").distinct()


_SCANNED = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("run", pa.binary()), ("seam", pa.int32()), ("tree", pa.int32()),
                      ("prefix", pa.binary()), ("set_key", pa.binary()), ("sketch", pa.binary())])


def _as_batches(table: pa.Table, schema: pa.Schema) -> list[pa.RecordBatch]:
    """The table with missing columns filled with null, in the order of ``schema``."""
    columns = [table.column(f.name) if f.name in table.column_names else pa.nulls(len(table), f.type) for f in schema]
    return pa.table(columns, schema=schema).combine_chunks().to_batches()


def _full_sets(texts: DataFrame, linked: DataFrame, size: int) -> DataFrame:
    """``set_key, shingles`` (sorted hashes) of the classes in ``linked``, read again from the texts."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column("text"), size):
                yield pa.record_batch({"set_key": pa.array([_set_key(s) for s in sets], pa.binary()),
                                       "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    wanted = linked.select(F.col("doc_id").alias("wanted_id"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text").mapInArrow(
        collect, "set_key binary, shingles binary")
    return found.join(linked, "set_key", "left_semi").dropDuplicates(["set_key"])


def _confirmed(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``links`` whose classes ``a`` and ``b`` are at least ``similarity`` alike on their full sets."""
    percent = round(100 * similarity)
    columns = links.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                alike.append(100 * common >= percent * (len(both) - common))
            yield batch.select(columns).filter(pa.array(alike, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("set_b"))
    both = links.join(left, "a").join(right, "b").select(*columns, "set_a", "set_b")
    return both.mapInArrow(compare, links.schema)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` (always to a smaller key) to its end, doubling the step each round."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        stepped = write_and_read(parents.join(up, "parent", "left").select(
            "node", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")), "forest-roots")
        parents = stepped.select("node", "parent")
        if stepped.where("moved").isEmpty():
            return parents


CAREFUL_ROUNDS = 2


def _linked_classes(links: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``set_key, root`` for every class that confirmed links join to a smaller one, beginning with ``groups``.

    ``links`` name the classes ``a, b`` and their present groups ``ga, gb``.
    In the first rounds each group confirms its link to its smallest neighbour only, which settles nearly
    all links of large groups; whatever still joins different groups is then confirmed at once.
    """
    turn = 0
    while not links.isEmpty():
        if turn == CAREFUL_ROUNDS:
            links = write_and_read(_confirmed(links, sets, similarity), "forest-confirmed")
        picks = links.groupBy(F.greatest("ga", "gb").alias("node")).agg(
            F.min(F.struct(F.least("ga", "gb").alias("parent"), "a", "b")).alias("pick")).select("node", "pick.*")
        if turn < CAREFUL_ROUNDS:
            picks = write_and_read(picks, "forest-picks")
            links = links.join(picks.select("a", "b"), ["a", "b"], "left_anti")
            picks = _confirmed(picks, sets, similarity)
        roots = _roots(write_and_read(picks.select("node", "parent"), "forest-joined"))
        ra, rb = (roots.select(F.col("node").alias(g), F.col("parent").alias(f"{g}_root")) for g in ("ga", "gb"))
        links = write_and_read(
            links.join(ra, "ga", "left").join(rb, "gb", "left")
            .select("a", "b", F.coalesce("ga_root", "ga").alias("ga"), F.coalesce("gb_root", "gb").alias("gb"))
            .where("ga <> gb"), "forest-open")
        moved = roots.select(F.col("node").alias("root"), F.col("parent").alias("new_root"))
        new = roots.select(F.col("node").alias("set_key"), F.col("parent").alias("root"))
        groups = write_and_read(
            groups.join(moved, "root", "left").select("set_key", F.coalesce("new_root", "root").alias("root")).union(new),
            "forest-groups")
        turn += 1
    return groups


def rarity_levels(sets: DataFrame) -> np.ndarray:
    """How common shingles are: one byte for each of 2 ** RARITY_BITS ranges of hashes, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(counts, _hash_range(np.frombuffer(shingles.as_buffer(), np.uint64)), 1)
        held = np.flatnonzero(counts)
        yield pa.record_batch({"part": pa.array(held, pa.int32()), "n": pa.array(counts[held], pa.int64())})

    counted = sets.select("shingles").mapInArrow(count, "part int, n bigint").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << RARITY_BITS, np.uint8)
    levels[counted.column("part").to_numpy()] = np.minimum(255, 8 * np.log2(counted.column("n").to_numpy()))
    return levels


def _hash_range(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _crowded_links(crowds: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All links ``a, b, ga, gb`` that may exist between different groups of a crowded run.

    Every set is sorted by the rarity of its shingles. Sets that are alike enough share a shingle near
    the front of both, and enough shingles can follow the first one that they share.
    """
    percent = round(100 * similarity)
    placed = crowds.join(groups, "set_key", "left").select("set_key", "run", F.coalesce("root", "set_key").alias("root"))
    mixed = placed.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = write_and_read(placed.join(mixed, "run", "left_semi").select("set_key", "root").distinct(), "forest-crowds")
    if unsettled.isEmpty():
        return unsettled.selectExpr("set_key a", "set_key b", "root ga", "root gb")
    held = write_and_read(sets.join(unsettled, "set_key"), "forest-crowded-sets")
    levels = rarity_levels(held)

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, shingles, places, sizes = [], [], [], []
            for row, value in enumerate(batch.column("shingles")):
                hashes = np.frombuffer(value.as_buffer(), np.uint64)
                front = len(hashes) - -(-percent * len(hashes) // 100) + 1
                shingles.append(hashes[np.argsort(levels[_hash_range(hashes)], kind="stable")[:front]].view(np.int64))
                places.append(np.arange(front))
                rows.append(np.full(front, row))
                sizes.append(np.full(front, len(hashes)))
            at = pa.array(np.concatenate(rows))
            yield pa.record_batch({
                "shingle": pa.array(np.concatenate(shingles)), "place": pa.array(np.concatenate(places), pa.int32()),
                "size": pa.array(np.concatenate(sizes), pa.int32()), "set_key": batch.column("set_key").take(at), "root": batch.column("root").take(at)})

    front = write_and_read(held.select("set_key", "root", "shingles").mapInArrow(
        fronts, "shingle bigint, place int, size int, set_key binary, root binary"), "forest-fronts")
    x, y = front.alias("x"), front.alias("y")
    common = F.lit(100 + percent) * (1 + F.least(F.expr("x.size - x.place - 1"), F.expr("y.size - y.place - 1")))
    pairs = x.where(F.expr(f"{100 + percent} * (size - place) >= {2 * percent} * size")).join(y, (
        F.expr("x.shingle = y.shingle and x.root <> y.root and struct(x.size, x.set_key) < struct(y.size, y.set_key)")
        & (common >= percent * F.expr("x.size + y.size"))))
    low = F.expr("x.set_key < y.set_key")
    sides = [F.when(low, F.col(f"{p}.{c}")).otherwise(F.col(f"{q}.{c}")).alias(name)
             for p, q, c, name in (("x", "y", "set_key", "a"), ("y", "x", "set_key", "b"), ("x", "y", "root", "ga"), ("y", "x", "root", "gb"))]
    return write_and_read(pairs.select(*sides).distinct(), "forest-crowded-links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          similarity: float = 0.8, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` of their word shingles.

    Words are compared without regard to ASCII case. One row per input row: ``doc_id, text_hash, n_shingles,
    component_id, kept``; ``component_id`` is the smallest id reachable over links and ``kept`` is true for the
    document that has it. Null, empty and blank texts have no shingles and stay alone. Rows that repeat an id
    are judged by their own texts; null ids count as larger than all others. Other input columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    signed = write_and_read(_signed(texts.withColumn("text_hash", F.xxhash64("text")), shingle_words, settings), "forest-signed")
    classes = write_and_read(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "forest-classes")
    links, crowds = (write_and_read(found, name) for found, name in zip(_forest_links(classes, settings), ("forest-candidates", "forest-runs")))
    linked = links.select(F.explode(F.array("a", "b")).alias("set_key")).union(crowds.select("set_key")).distinct()
    sets = write_and_read(_full_sets(texts, classes.join(linked, "set_key").select("set_key", "doc_id"), shingle_words), "forest-sets")
    alone = classes.select("set_key", F.col("set_key").alias("root")).limit(0)
    groups = _linked_classes(links.select("a", "b", F.col("a").alias("ga"), F.col("b").alias("gb")), alone, sets, similarity)
    groups = _linked_classes(_crowded_links(crowds, groups, sets, similarity), groups, sets, similarity)
    members = classes.select("set_key", "doc_id").join(groups, "set_key", "left").select(
        "set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    smallest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    members = write_and_read(members.join(smallest, "root").select("set_key", "component_id"), "forest-members")
    return signed.join(members, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: object) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays.

    Rows that repeat both id and text are one document, of which one row stays. ``options`` are those of
    ``near_duplicate_groups``. All columns of the input are kept as they are.
    """
    kept = near_duplicate_groups(docs, id_col, text_col, **options).where("kept").select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).alias("kept_document")).distinct()
    document = F.struct(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("hash"))
    columns = docs.columns
    once = docs.select(F.struct(*columns).alias("row"), document.alias("document")).join(
        kept, F.col("document") == F.col("kept_document"), "left_semi").dropDuplicates(["document"])
    return once.select("row.*")
