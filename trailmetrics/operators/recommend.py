"""Recommendation jobs: matrix factorisation, item similarities, candidates and scoring.

Item-to-item similarity with a threshold and no cap is quadratic in the number
of items by definition.  It is computed exactly by a blocked product: items are
hashed into blocks, every (block, block) pair is one task, and inside a task
the cosines of the two blocks are a NumPy matrix product filtered by the
threshold.  Work is even across tasks and nothing is held for all items at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import word_runs
from trailmetrics.session import fresh_work_path

ALS_RANK = 5
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_SEED = 42
#: Products whose co-ratings one task counts, with twice as many others; of them, those compared at once, and their ratings expanded at once.
CHUNK_PRODUCTS, STRIP_PRODUCTS, STRIP_ENTRIES = 8000, 16, 4096
#: Neighbouring columns whose maximum is taken first when the best of a row are searched.
RUN_COLUMNS = 64
ITEMS_PER_BLOCK = 2000
TERMS_PER_SLICE = 1024
#: Items around one centre of the neighbour search, the most centres, and listed products that a task compares at once.
GROUP_ITEMS, MAX_GROUPS, LISTED_PER_TASK = 500, 1024, 20_000
#: Items around one centre if only the best neighbours count, of which every group gives its own; and cosines held at once.
WIDE_GROUP_ITEMS, COSINES_AT_ONCE = 20_000, 2_000_000
#: Users and products that a task compares when recommendations are judged.
SLICE_USERS, BLOCK_PRODUCTS = 5_000, 20_000


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


class FactorModel(NamedTuple):
    """A trained ALS model, which knows users and products by dense integers, and the ``id, code`` tables of both."""

    model: ALSModel
    users: DataFrame
    products: DataFrame


def dense_ids(ids: DataFrame) -> DataFrame:
    """``id, code``: consecutive integers from 0 for the distinct non-null values of the one column of ``ids``.

    Each task numbers its own range of ids; the sizes of the ranges, one row each, give where its numbers start.
    """
    placed = ids.toDF("id").where("id is not null").distinct().repartitionByRange("id").select("id", F.monotonically_increasing_id().alias("place"))
    path = fresh_work_path(ids.sparkSession, "dense-ids")
    placed.write.parquet(path)
    task = F.shiftright("place", 33)
    placed = ids.sparkSession.read.schema(placed.schema).parquet(path).select("id", task.alias("task"), (F.col("place") - F.shiftleft(task, 33)).alias("row"))
    sizes = placed.groupBy("task").agg(F.count("*").alias("n"))
    starts = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    return placed.join(F.broadcast(starts), "task").select("id", (F.col("start") + F.col("row")).alias("code"))


def train_als(ratings: DataFrame, users: DataFrame, products: DataFrame, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
              reg: float = ALS_REG, seed: int = ALS_SEED) -> FactorModel:
    """Explicit-feedback ALS over (user_id, product_id, score); every row is one observation.

    ``users`` and ``products`` are the ``dense_ids`` of the ratings, so ids may be any 64-bit integers; there may be up to 2^31 of each.
    """
    rows = ratings.join(users.toDF("user_id", "user"), "user_id").join(products.toDF("product_id", "item"), "product_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), F.col("score").cast("float").alias("rating"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="user", itemCol="item",
              ratingCol="rating", nonnegative=False, implicitPrefs=False, coldStartStrategy="drop")
    return FactorModel(als.fit(rows), users, products)


def _factors(vectors: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``code, name, factors`` of one side of a model, under the ids that were trained."""
    return vectors.select(F.col("id").cast("bigint").alias("code"), F.transform("features", lambda x: x.cast("double")).alias("factors")).join(
        ids.withColumnRenamed("id", name), "code")


def als_factors(trained: FactorModel) -> DataFrame:
    """kind ('user' or 'product'), id, factors as doubles."""
    sides = [_factors(vectors, ids, "id").select(F.lit(kind).alias("kind"), "id", "factors")
             for kind, vectors, ids in (("user", trained.model.userFactors, trained.users), ("product", trained.model.itemFactors, trained.products))]
    return sides[0].unionByName(sides[1])


def als_user_recommendations(trained: FactorModel, k: int = 20) -> DataFrame:
    """Top k products per user by dot product, scores over 0, ties by product id.

    Candidates come from ALS's blocked top-k; scores are recomputed in double
    precision from the factors and ranked again inside each user's k rows.
    """
    recs = trained.model.recommendForAllUsers(k).select(F.col("user").cast("bigint").alias("user"), F.explode("recommendations").alias("r"))
    recs = recs.select("user", F.col("r.item").cast("bigint").alias("item"))
    users = _factors(trained.model.userFactors, trained.users, "owner_id").select(F.col("code").alias("user"), "owner_id", F.col("factors").alias("u"))
    items = _factors(trained.model.itemFactors, trained.products, "product_id").select(F.col("code").alias("item"), "product_id", F.col("factors").alias("v"))
    scored = recs.join(users, "user").join(items, "item").select("owner_id", "product_id", _dot(F.col("u"), F.col("v")).alias("score")).where(F.col("score") > 0)
    w = Window.partitionBy("owner_id").orderBy(F.desc("score"), F.asc("product_id"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).select("owner_id", "rank", "product_id", "score")


def _unit_vectors(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    norm = F.sqrt(F.aggregate(F.transform(vec_col, lambda x: x * x), F.lit(0.0), lambda a, v: a + v))
    return vectors.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec"), norm.alias("norm")).where(
        F.col("norm") > 0
    ).select("id", F.transform("vec", lambda x: x / F.col("norm")).alias("unit"))


def _block_pair_keys(blocks: int) -> Column:
    """For an item in block b: every pair (min(b, c), max(b, c)) over all blocks c, tagged with its side."""
    b = F.col("_block")
    return F.transform(
        F.sequence(F.lit(0), F.lit(blocks - 1)),
        lambda c: F.struct(F.least(b, c).alias("lo"), F.greatest(b, c).alias("hi")),
    )


def _dense_products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    return np.vstack(left["unit"].to_numpy()) @ np.vstack(right["unit"].to_numpy()).T


def _sparse_products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Dot products of (terms, unit) rows, summed over slices of their common vocabulary so memory stays bounded."""
    sides = [(side["terms"].map(len).to_numpy(), np.concatenate(side["terms"].to_numpy()),
              np.concatenate(side["unit"].to_numpy())) for side in (left, right)]
    codes, vocabulary = pd.factorize(np.concatenate([terms for _, terms, _ in sides]))
    entries = []
    for (lengths, _, weights), code in zip(sides, np.split(codes, [len(sides[0][1])])):
        order = np.argsort(code, kind="stable")
        entries.append((len(lengths), np.repeat(np.arange(len(lengths)), lengths)[order], code[order], weights[order]))
    sims = np.zeros((len(left), len(right)))
    for low in range(0, len(vocabulary), TERMS_PER_SLICE):
        slices = []
        for rows, row, code, weight in entries:
            start, end = np.searchsorted(code, [low, low + TERMS_PER_SLICE])
            dense = np.zeros((rows, TERMS_PER_SLICE))
            dense[row[start:end], code[start:end] - low] = weight[start:end]
            slices.append(dense)
        sims += slices[0] @ slices[1].T
    return sims


def cosine_pairs(vectors: DataFrame, id_col: str = "id", vec_col: str = "vec", min_sim: float = 0.4,
                 blocks: int | None = None) -> DataFrame:
    """Ordered pairs (product_id, other_id, sim) of distinct items with cosine strictly above ``min_sim``.

    Zero vectors are left out.  Every item is replicated to the ``blocks`` block
    pairs it belongs to; each block pair is one group computed with NumPy.  By
    default there are as many blocks as keep each near ``ITEMS_PER_BLOCK`` items.
    """
    return _block_cosines(_unit_vectors(vectors, id_col, vec_col), _dense_products, min_sim, blocks)


def _block_cosines(unit: DataFrame, products: Callable[[pd.DataFrame, pd.DataFrame], np.ndarray], min_sim: float,
                   blocks: int | None = None, most: int | None = None, weight: float = 1.0) -> DataFrame:
    """Pairs above ``min_sim``; with ``most``, of each block only the best of each item by ``weight`` * sim, then by id."""
    blocks = blocks or max(1, math.ceil(unit.count() / ITEMS_PER_BLOCK))
    staged = unit.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    replicated = staged.select(*unit.columns, "_block", F.inline(_block_pair_keys(blocks)))

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = pdf["lo"].iloc[0], pdf["hi"].iloc[0]
        left, right = pdf[pdf["_block"] == lo], pdf[pdf["_block"] == hi]
        if left.empty or right.empty:
            return pd.DataFrame({"product_id": [], "other_id": [], "sim": []})
        if most:
            left, right = left.sort_values("id"), right.sort_values("id")
        sims = products(left, right)
        if most:
            weighted = np.where(sims > min_sim, sims * weight, 0)
            weighted[np.equal.outer(left["id"].to_numpy(), right["id"].to_numpy())] = 0
            a, b = _best_of_rows(weighted, most)
            # Within one block both directions are there already.
            d, c = _best_of_rows(np.ascontiguousarray(weighted.T) if lo != hi else np.zeros((0, 1)), most)
            ids = left["id"].to_numpy(), right["id"].to_numpy()
            return pd.DataFrame({"product_id": np.concatenate([ids[0][a], ids[1][d]]), "other_id": np.concatenate([ids[1][b], ids[0][c]]),
                                 "sim": np.concatenate([sims[a, b], sims[c, d]])})
        a, b = np.nonzero(sims > min_sim)
        found = pd.DataFrame({"product_id": left["id"].to_numpy()[a], "other_id": right["id"].to_numpy()[b], "sim": sims[a, b]})
        if lo == hi:
            return found[found["product_id"] != found["other_id"]]
        return pd.concat([found, found.rename(columns={"product_id": "other_id", "other_id": "product_id"})])

    return replicated.groupBy("lo", "hi").applyInPandas(compute, "product_id long, other_id long, sim double")


def _unit_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.vstack(table.column("unit").to_numpy(zero_copy_only=False)).astype(np.float64)


def neighbours_of(products: DataFrame, unit: DataFrame, min_sim: float = 0.4, group_items: int | None = None) -> DataFrame:
    """(product_id, other_id, sim): every other item whose cosine with a listed product exceeds ``min_sim``.

    If ``products`` has a column ``most``, only so many of a product's best neighbours are sure to be among the rows, and
    a task leaves out those beyond.

    The same pairs as :func:`cosine_pairs` restricted to the listed products, but computed only for them. Items are
    grouped around some of them, and a group has a radius, the angle to its farthest item. A listed product is sent
    only to groups that can hold a neighbour: by the triangle inequality, those whose centre is not farther from it
    than the angle of ``min_sim`` and the radius together. Large groups and long lists are split over further tasks.
    """
    group_items = group_items or (WIDE_GROUP_ITEMS if "most" in products.columns else GROUP_ITEMS)
    centres = max(1, min(MAX_GROUPS, unit.count() // group_items))
    centre = np.vstack([row["unit"] for row in unit.orderBy(F.xxhash64("id")).limit(centres).collect()] or [[1.0]])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each item's nearest centre and its angle to it."""
        for batch in batches:
            if batch.num_rows:
                cosines = np.clip(_unit_matrix(batch) @ centre.T, -1, 1)
                yield pa.record_batch([*batch.columns, pa.array(cosines.argmax(axis=1)), pa.array(np.arccos(cosines.max(axis=1)))], ["id", "unit", "group", "angle"])

    path = fresh_work_path(unit.sparkSession, "item-groups")
    grouped = unit.select("id", "unit").mapInArrow(assign, "id long, unit array<double>, group long, angle double")
    grouped.write.parquet(path)
    grouped = unit.sparkSession.read.schema(grouped.schema).parquet(path)
    # At most MAX_GROUPS rows come to the driver.
    sizes = {row["group"]: (row["radius"], math.ceil(row["n"] / (2 * group_items)))
             for row in grouped.groupBy("group").agg(F.max("angle").alias("radius"), F.count("*").alias("n")).collect()}
    held = np.array(sorted(sizes), np.int64)
    reach = math.acos(max(-1.0, min(1.0, min_sim))) + np.array([sizes[g][0] for g in held]) + 1e-6

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of groups that may hold neighbours of each listed product."""
        for batch in batches:
            if batch.num_rows and len(held):
                row, at = np.nonzero(np.arccos(np.clip(_unit_matrix(batch) @ centre[held].T, -1, 1)) <= reach)
                parts = np.array([sizes[g][1] for g in held])[at]
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                listed = batch.take(pa.array(np.repeat(row, parts)))
                yield pa.record_batch([*listed.columns, pa.array(np.repeat(held[at], parts)), pa.array(part)], ["id", "unit", "most", "group", "part"])

    most = F.max("most") if "most" in products.columns else F.lit(2**62)
    listed = products.groupBy(F.col("product_id").alias("id")).agg(most.cast("long").alias("most")).join(unit, "id").select("id", "unit", "most")
    slices = max(1, math.ceil(listed.count() / LISTED_PER_TASK))
    probes = listed.mapInArrow(reachable, "id long, unit array<double>, most long, group long, part long").withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)))
    parts = F.create_map(*(F.lit(x) for g in held.tolist() for x in (g, sizes[g][1]))) if len(held) else F.lit(None).cast("map<bigint,int>")
    items = grouped.select("id", "unit", "group", F.pmod(F.xxhash64("id"), parts[F.col("group")]).alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            # Products that need equally many neighbours lie together, and of equal neighbours the lower ids come first.
            left, right = left.sort_by("most"), right.sort_by("id")
            a, b = _unit_matrix(left), _unit_matrix(right)
            ids_a, ids_b, most = left.column("id").to_numpy(), right.column("id").to_numpy(), left.column("most").to_numpy()
            rows = max(1, COSINES_AT_ONCE // len(b))
            for start in range(0, len(a), rows):
                sims = a[start:start + rows] @ b.T
                near = (sims > min_sim) & np.not_equal.outer(ids_a[start:start + rows], ids_b)
                needed = most[start:start + rows].max()
                i, j = _best_of_rows(np.where(near, sims, 0), needed) if min_sim >= 0 and needed < len(b) else np.nonzero(near)
                found.append((ids_a[start + i], ids_b[j], sims[i, j]))
        return pa.table(dict(zip(("product_id", "other_id", "sim"), map(np.concatenate, zip(*found)))))

    key = ["group", "part", "slice"]
    return probes.groupBy(*key).cogroup(items.groupBy(*key)).applyInArrow(compare, "product_id long, other_id long, sim double")


def item_factor_similarity(factors: DataFrame, min_sim: float = 0.4, most: int | None = None, weight: float = 1.0) -> DataFrame:
    """Cosine pairs of the products' factors; ``most`` and ``weight`` as in :func:`content_item_similarity`."""
    return _block_cosines(unit_factors(factors), _dense_products, min_sim, most=most, weight=weight)


def top_per_owner(pairs: DataFrame, n: int, owner: str = "product_id", order: list[Column] | None = None) -> DataFrame:
    """Best ``n`` rows per owner with a rank; Spark keeps n rows per owner per task before shuffling."""
    order = order or [F.desc("sim"), F.asc("other_id")]
    w = Window.partitionBy(owner).orderBy(*order)
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def _kth_largest(sims: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest value of each row; it lies in the ``k`` runs of columns with the largest maxima, or behind the last whole run."""
    runs = sims.shape[1] // RUN_COLUMNS
    if runs > 2 * k:
        whole = sims[:, :runs * RUN_COLUMNS].reshape(len(sims), runs, RUN_COLUMNS)
        best = np.argpartition(whole.max(axis=2), runs - k, axis=1)[:, runs - k:]
        held = np.take_along_axis(whole, best[:, :, None], axis=1).reshape(len(sims), k * RUN_COLUMNS)
        sims = np.hstack([held, sims[:, runs * RUN_COLUMNS:]])
    return np.partition(sims, sims.shape[1] - k, axis=1)[:, sims.shape[1] - k]


def _best_of_rows(sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` largest positive values of each row; of equal ones for the last places, the first."""
    least = _kth_largest(sims, k) if k < sims.shape[1] else np.zeros(len(sims))
    i, j = np.divmod(np.flatnonzero(sims >= np.where(least > 0, least, np.nextafter(0, 1))[:, None]), max(1, sims.shape[1]))
    tied = sims[i, j] == least[i]
    above = np.bincount(i[~tied], minlength=len(sims))
    ties, keep = i[tied], ~tied
    keep[tied] = np.arange(len(ties)) - np.searchsorted(ties, ties) < k - above[ties]
    return i[keep], j[keep]


def _co_rated(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` products of ``right`` most similar to each of ``left``; both hold ``id, n, users, counts``.

    Users who rated many products of both sides enter a matrix product; the others add one number per pair of products.
    """
    sides = [side.sort_by("id").combine_chunks() for side in (left, right)]
    ids, n = ([side.column(c).to_numpy() for side in sides] for c in ("id", "n"))
    users, counts = ([side.column(c).combine_chunks().flatten().to_numpy() for side in sides] for c in ("users", "counts"))
    at = [np.repeat(np.arange(len(side)), pc.list_value_length(side.column("users")).to_numpy()) for side in sides]
    known, codes = np.unique(np.concatenate(users), return_inverse=True)
    codes = np.split(codes, [len(users[0])])
    held = [np.bincount(code, minlength=len(known)) for code in codes]
    busy = held[0] * held[1] > len(left) * len(right) / 64
    dense = []
    for side, code, row, count in zip(sides, codes, at, counts):
        matrix, among = np.zeros((len(side), busy.sum())), busy[code]
        matrix[row[among], (np.cumsum(busy) - 1)[code[among]]] = count[among]
        dense.append(matrix)
    # What the other users rated on the right, one user after the other.
    by_user = np.argsort(codes[1], kind="stable")
    start, length = np.cumsum(held[1]) - held[1], np.where(busy, 0, held[1])
    strips = range(0, len(left), STRIP_PRODUCTS)
    entries = np.searchsorted(at[0], [*strips, len(left)])
    found = []
    n_right, held_sims = n[1].astype(float), np.empty((STRIP_PRODUCTS, len(right)))
    for low, first, end in zip(strips, entries, entries[1:]):
        n_left = n[0][low:low + STRIP_PRODUCTS]
        co = dense[0][low:low + STRIP_PRODUCTS] @ dense[1].T
        for entry in range(first, end, STRIP_ENTRIES):
            part = slice(entry, min(entry + STRIP_ENTRIES, end))
            user = codes[0][part]
            many = length[user]
            other = by_user[np.arange(many.sum()) + np.repeat(start[user] - np.cumsum(many) + many, many)]
            np.add.at(co.reshape(-1), np.repeat(at[0][part] - low, many) * len(right) + at[1][other], np.repeat(counts[0][part], many) * counts[1][other].astype(float))
        itself = np.searchsorted(ids[1], ids[0][low:low + STRIP_PRODUCTS]).clip(max=len(right) - 1)
        same = np.flatnonzero(ids[1][itself] == ids[0][low:low + STRIP_PRODUCTS])
        co[same, itself[same]] = 0
        sims = np.multiply.outer(n_left.astype(float), n_right, out=held_sims[:len(n_left)])
        np.divide(co, np.sqrt(sims, out=sims), out=sims)
        i, j = _best_of_rows(sims, k)
        found.append((ids[0][low + i], ids[1][j], co[i, j].astype(np.int64), sims[i, j]))
    return pa.table(dict(zip(("product_id", "other_id", "co", "sim"), map(np.concatenate, zip(*found)))))


def cooccurrence_similarity(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Item-CF: co(a, b) / sqrt(n(a) * n(b)) from co-rating row counts, top k per product.

    co(a, b) is the sum over users of the product of their row counts.  Products are dealt into blocks. A task finds the
    best of one block for the products of another, so the pairs are never stored, and the best of all blocks remain.
    """
    per_user = ratings.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("c"))
    raters = per_user.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("c").alias("n"), F.collect_list(F.when(F.col("user_id").isNotNull(), F.struct("user_id", "c"))).alias("raters"))
    path = fresh_work_path(ratings.sparkSession, "raters")
    raters.where("id is not null").select("id", "n", F.col("raters.user_id").alias("users"), F.col("raters.c").alias("counts")).write.parquet(path)
    stored = ratings.sparkSession.read.schema("id long, n long, users array<long>, counts array<long>")
    products = max(1, stored.parquet(path).count())
    blocks, others = math.ceil(products / CHUNK_PRODUCTS), math.ceil(products / (2 * CHUNK_PRODUCTS))

    def dealt(own: str, parts: int, other: str, copies: int) -> DataFrame:
        # Each side is read anew, for a cogroup of one table with itself can lose columns.
        return stored.parquet(path).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).repartition(
            min(4 * blocks * others, 2000), "block", "other")  # A given number, for small inputs of long tasks would be merged.

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        if len(left) and len(right):
            return _co_rated(left, right, k)
        return pa.table({"product_id": np.zeros(0, np.int64), "other_id": np.zeros(0, np.int64), "co": np.zeros(0, np.int64), "sim": np.zeros(0)})

    sides = dealt("block", blocks, "other", others), dealt("other", others, "block", blocks)
    sims = sides[0].groupBy("block", "other").cogroup(sides[1].groupBy("block", "other")).applyInArrow(nearest, "product_id long, other_id long, co long, sim double")
    return top_per_owner(sims, k).select("product_id", "rank", "other_id", "co", "sim")


def tag_tfidf(products: DataFrame) -> DataFrame:
    """product_id, term, tf, df, weight = tf * ln((N + 1) / (df + 1)) over lower-cased tag words."""
    n_products = products.count()
    text = F.lower(F.array_join(F.col("tags"), " "))
    terms = products.select("product_id", F.explode(F.split(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", -1)).alias("term"))
    terms = terms.where(F.col("term") != "")
    tf = terms.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "term").select(
        "product_id", "term", "tf", "df",
        (F.col("tf") * F.log((F.lit(n_products) + 1) / (F.col("df") + 1))).alias("weight"),
    )


def sparse_cosine_pairs(weights: DataFrame, id_col: str, min_sim: float | None = 0.4,
                        left_ids: DataFrame | None = None) -> DataFrame:
    """Cosine between sparse vectors given as (id, term, weight) rows, via a postings join on term.

    Only pairs sharing a term are ever formed.  ``left_ids`` restricts the first
    side (for example to seed items).  Returns (left, right, sim) for left != right.
    """
    norms = weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm")).where(F.col("norm") > 0)
    w = weights.where(F.col("weight") != 0)
    left = w.select(F.col(id_col).alias("left"), "term", F.col("weight").alias("wl"))
    if left_ids is not None:
        left = left.join(left_ids.select(F.col(id_col).alias("left")), "left", "left_semi")
    right = w.select(F.col(id_col).alias("right"), "term", F.col("weight").alias("wr"))
    dots = left.join(right, "term").where(F.col("left") != F.col("right")).groupBy("left", "right").agg(
        F.sum(F.col("wl") * F.col("wr")).alias("dot")
    )
    nl = norms.select(F.col(id_col).alias("left"), F.col("norm").alias("nl"))
    nr = norms.select(F.col(id_col).alias("right"), F.col("norm").alias("nr"))
    sims = dots.join(nl, "left").join(nr, "right").select(
        "left", "right", (F.col("dot") / (F.col("nl") * F.col("nr"))).alias("sim")
    )
    if min_sim is not None:
        sims = sims.where(F.col("sim") > min_sim)
    return sims


def content_item_similarity(tfidf: DataFrame, min_sim: float = 0.4, most: int | None = None, weight: float = 1.0) -> DataFrame:
    """Cosine pairs over tag TF-IDF vectors, which travel as lists of (term, weight).

    Give ``most`` if only so many best pairs of each product by ``weight`` * sim are needed; most others are then left out.
    """
    entries = tfidf.where(F.col("weight") != 0).groupBy(F.col("product_id").alias("id")).agg(
        F.collect_list(F.struct("term", F.col("weight").cast("double").alias("weight"))).alias("entries"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )
    unit = entries.select("id", F.col("entries.term").alias("terms"),
                          F.transform("entries", lambda e: e["weight"] / F.col("norm")).alias("unit"))
    return _block_cosines(unit, _sparse_products, min_sim, most=most, weight=weight)


def publish_lists(ranked: DataFrame, owner: str, item: str, score: str) -> DataFrame:
    """One row per owner with its (item, score) list in rank order."""
    grouped = ranked.groupBy(owner).agg(F.sort_array(F.collect_list(F.struct("rank", item, score))).alias("_l"))
    recs = F.transform("_l", lambda e: F.struct(e[item].cast("bigint").alias("product_id"), e[score].cast("double").alias("score")))
    return grouped.select(F.col(owner).alias("owner_id"), recs.alias("recs"))


def top_of_lists(lists: DataFrame, n: int = 5) -> DataFrame:
    """The first n entries of each published list, with rank."""
    return lists.select("owner_id", F.posexplode(F.slice("recs", 1, n)).alias("pos", "e")).select(
        "owner_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.product_id").alias("product_id"),
        F.col("e.score").alias("score"),
    )


def hydrate(ranked: DataFrame, products: DataFrame, averages: DataFrame) -> DataFrame:
    """Attach name, categories and mean score (0 when unrated); unknown products drop out."""
    details = products.select(F.col("product_id").alias("other_id"), "name", "categories")
    avg = averages.select(F.col("product_id").alias("other_id"), "avg_score")
    return ranked.join(details, "other_id").join(avg, "other_id", "left").select(
        F.col("product_id").alias("owner_id"), "rank", F.col("other_id").alias("product_id"), "name", "categories",
        "sim", F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("avg_score"),
    )


HYBRID_WEIGHTS = {"als": 0.3, "content": 0.3, "itemcf": 0.4}


def hybrid(lists: dict[str, DataFrame], n: int = 10, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted concatenation of similarity lists (repeats not merged), top n per owner."""
    weights = weights or HYBRID_WEIGHTS
    parts = [
        df.select(F.col("product_id").alias("owner_id"), F.col("other_id").alias("product_id"),
                  F.lit(source).alias("source"), (F.col("sim") * F.lit(weights[source])).alias("score"))
        for source, df in lists.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    w = Window.partitionBy("owner_id").orderBy(F.desc("score"), F.asc("product_id"), F.asc("source"))
    return union.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "owner_id", "rank", "product_id", "source", "score"
    )


def latest_stream_ratings(stream_history: DataFrame) -> DataFrame:
    """Each user's newest streamed product rating (rated_at desc, msg_offset desc)."""
    w = Window.partitionBy("user_id").orderBy(F.desc("rated_at"), F.desc("msg_offset"), F.asc("product_id"))
    return stream_history.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def needed_neighbours(triggers: DataFrame, history: DataFrame, k: int = 20) -> DataFrame:
    """``product_id, most``: how many of a triggered product's best neighbours hold k that each of its users never rated."""
    rated = history.groupBy("user_id").agg((F.count_distinct("product_id") + k).alias("most"))
    return triggers.select("user_id", "product_id").join(rated, "user_id").groupBy("product_id").agg(F.max("most").alias("most"))


def unrated_candidates(triggers: DataFrame, sims: DataFrame, history: DataFrame, k: int = 20) -> DataFrame:
    """Neighbours of each user's trigger product that the user never rated, top k by sim.

    At most ``h`` of a user's ``h`` distinct rated products can be among the
    neighbours, so the answer lies within the trigger's first k + h neighbours
    in (sim desc, id asc) order.  Neighbours are ranked once per product, and
    only that prefix is joined per user, instead of every neighbour.
    """
    rated = history.select("user_id", "product_id").distinct()
    rated_counts = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    trig = triggers.select("user_id", F.col("product_id").alias("_trigger")).join(rated_counts, "user_id", "left")
    w_n = Window.partitionBy("_trigger").orderBy(F.desc("sim"), F.asc("product_id"))
    ranked = sims.select(F.col("product_id").alias("_trigger"), F.col("other_id").alias("product_id"), "sim") \
        .withColumn("_nr", F.row_number().over(w_n))
    neigh = trig.join(ranked, "_trigger").where(F.col("_nr") <= F.lit(k) + F.coalesce(F.col("_h"), F.lit(0)))
    fresh = neigh.join(rated, ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("sim"), F.asc("product_id"))
    return fresh.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "user_id", "rank", "product_id", "sim"
    )


def unit_factors(factors: DataFrame) -> DataFrame:
    """(id, unit): product factor vectors scaled to length 1; zero vectors are left out."""
    products = factors.where(F.col("kind") == "product").select("id", F.col("factors").alias("vec"))
    return _unit_vectors(products, "id", "vec")


def score_candidates(candidates: DataFrame, recent: DataFrame, sims: DataFrame | None = None, min_sim: float = 0.4,
                     unit: DataFrame | None = None) -> DataFrame:
    """avg(sim * score) + log10(max(pos, 1)) - log10(max(neg, 1)) over recent ratings similar to the candidate.

    Similarities come from the ``sims`` pair table, or, when ``unit`` factor
    vectors are given, are computed for just the (candidate, rated) pairs at
    hand (the same cosine the pair table stores), which avoids joining the
    quadratic pair table.
    """
    pairs = candidates.select("user_id", F.col("product_id").alias("cand")).join(
        recent.select("user_id", F.col("product_id").alias("rated"), "score"), "user_id"
    )
    if unit is not None:
        uc = unit.select(F.col("id").alias("cand"), F.col("unit").alias("_uc"))
        ur = unit.select(F.col("id").alias("rated"), F.col("unit").alias("_ur"))
        matched = pairs.where(F.col("cand") != F.col("rated")).join(uc, "cand").join(ur, "rated") \
            .withColumn("sim", _dot(F.col("_uc"), F.col("_ur"))).where(F.col("sim") > min_sim)
    else:
        s = sims.select(F.col("product_id").alias("cand"), F.col("other_id").alias("rated"), "sim").where(F.col("sim") > min_sim)
        matched = pairs.join(s, ["cand", "rated"])
    scored = matched.groupBy("user_id", "cand").agg(
        F.avg(F.col("sim") * F.col("score")).alias("_base"),
        F.count_if(F.col("score") > 3).alias("_pos"),
        F.count_if(F.col("score") <= 3).alias("_neg"),
    ).select(
        "user_id", F.col("cand").alias("product_id"),
        (F.col("_base") + F.log10(F.greatest(F.col("_pos"), F.lit(1))) - F.log10(F.greatest(F.col("_neg"), F.lit(1)))).alias("score"),
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("product_id"))
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).select("user_id", "rank", "product_id", "score")


def text_tokens(col: Column) -> Column:
    return word_runs(col, lower=True)


# ---- judging recommenders -------------------------------------------------------


def split_by_time(ratings: DataFrame, holdout_days: int) -> tuple[DataFrame, DataFrame]:
    """Ratings before and within the last ``holdout_days`` days of the table."""
    last = ratings.agg(F.max("rated_at")).first()[0] or 0
    recent = F.col("rated_at") > last - holdout_days * 86_400
    return ratings.where(~recent), ratings.where(recent)


def later_products(training: DataFrame, test: DataFrame) -> DataFrame:
    """``user_id, product_id``: what users of the training rows rated later for the first time."""
    pairs = test.select("user_id", "product_id").distinct().join(training.select("user_id", "product_id").distinct(), ["user_id", "product_id"], "left_anti")
    return pairs.join(training.select("user_id").distinct(), "user_id", "left_semi")


def unseen_popular(users: DataFrame, training: DataFrame, n: int) -> DataFrame:
    """Each user's n most rated products among those they have not rated.

    A user with r rated products finds them among the n + r most rated ones, so only that many places are tried.
    """
    seen = training.select("user_id", "product_id").distinct().join(users, "user_id", "left_semi")
    places = Window.orderBy(F.desc("ratings"), F.asc("product_id"))
    popular = training.groupBy("product_id").agg(F.count("*").alias("ratings")).withColumn("place", F.row_number().over(places))
    tried = users.join(seen.groupBy("user_id").agg(F.count("*").alias("rated")), "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), (F.coalesce("rated", F.lit(0)) + n).cast("int"))).alias("place"))
    unseen = tried.join(popular, "place").join(seen, ["user_id", "product_id"], "left_anti")
    return top_per_owner(unseen, n, "user_id", [F.asc("place")]).select("user_id", "product_id")


def unseen_cooccurring(users: DataFrame, training: DataFrame, n: int) -> DataFrame:
    """Each user's n unrated products with the highest similarity, summed over the products they have rated."""
    seen = training.select("user_id", "product_id").distinct().join(users, "user_id", "left_semi")
    reached = seen.join(cooccurrence_similarity(training).select("product_id", "other_id", "sim"), "product_id")
    scored = reached.groupBy("user_id", F.col("other_id").alias("product_id")).agg(F.sum("sim").alias("score")).join(seen, ["user_id", "product_id"], "left_anti")
    return top_per_owner(scored, n, "user_id", [F.desc("score"), F.asc("product_id")]).select("user_id", "product_id")


def unseen_by_factors(users: DataFrame, training: DataFrame, n: int) -> DataFrame:
    """Each user's n unrated products with the highest positive dot product of factors.

    Users are cut into slices and products into blocks. A task finds the best of one block for one slice, and the best of all blocks remain.
    """
    vectors = als_factors(train_als(training, *(dense_ids(training.select(c)) for c in ("user_id", "product_id"))))
    seen = training.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.collect_set("product_id").alias("seen"))
    asked = vectors.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("factors").alias("unit")).join(seen, "user_id")
    products = vectors.where("kind = 'product'").select("id", F.col("factors").alias("unit"))
    slices, blocks = (math.ceil(max(1, table.count()) / size) for table, size in ((users, SLICE_USERS), (products, BLOCK_PRODUCTS)))

    def dealt(table: DataFrame, id_col: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64(id_col), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            right = right.sort_by("id")
            ids, factors = right.column("id").to_numpy(), _unit_matrix(right)
            for start in range(0, len(left), 256):
                part = left.slice(start, 256)
                scores = _unit_matrix(part) @ factors.T
                for row, (user, rated) in enumerate(zip(part.column("user_id").to_pylist(), part.column("seen").to_pylist())):
                    scores[row, np.isin(ids, rated)] = 0
                    # Products ascend by id and the sort is stable, so ties go to the lower id.
                    order = np.argsort(-scores[row], kind="stable")[:n]
                    order = order[scores[row, order] > 0]
                    found.append((np.full(len(order), user), ids[order], scores[row, order]))
        return pa.table(dict(zip(("user_id", "product_id", "score"), map(np.concatenate, zip(*found)))))

    sides = dealt(asked, "user_id", "slice", slices, "block", blocks), dealt(products, "id", "block", blocks, "slice", slices)
    scored = sides[0].groupBy("slice", "block").cogroup(sides[1].groupBy("slice", "block")).applyInArrow(best, "user_id bigint, product_id bigint, score double")
    return top_per_owner(scored, n, "user_id", [F.desc("score"), F.asc("product_id")]).select("user_id", "product_id")


def backtest(ratings: DataFrame, holdout_days: int = 30, n: int = 10) -> DataFrame:
    """How many of the users' later products each method foresees from earlier ratings.

    One row per method, ``method, users, targets, recommended, hits, precision, recall``; a share of nothing is null.
    """
    training, test = split_by_time(ratings, holdout_days)
    path = fresh_work_path(ratings.sparkSession, "backtest-targets")
    later_products(training, test).write.parquet(path)
    targets = ratings.sparkSession.read.schema("user_id long, product_id long").parquet(path)
    users = targets.select("user_id").distinct()
    totals = targets.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("targets"))
    methods = {"popular": unseen_popular, "item_cf": unseen_cooccurring}
    if not training.isEmpty():
        methods["factors"] = unseen_by_factors
    given = [method(users, training, n).select(F.lit(name).alias("method"), "user_id", "product_id") for name, method in methods.items()]
    hits = reduce(DataFrame.unionByName, given).join(targets.withColumn("hit", F.lit(True)), ["user_id", "product_id"], "left")
    counted = hits.groupBy("method").agg(F.count("*").alias("recommended"), F.count_if("hit").alias("hits"))
    names = ratings.sparkSession.createDataFrame([(name,) for name in ("popular", "item_cf", "factors")], "method string")
    rows = names.crossJoin(F.broadcast(totals)).join(counted, "method", "left").fillna(0, ["recommended", "hits"])
    return rows.select("method", "users", "targets", "recommended", "hits", F.try_divide("hits", "recommended").alias("precision"),
                       F.try_divide("hits", "targets").alias("recall"))
