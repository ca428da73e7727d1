"""Neighbour and running-count operators over long ordered sequences, safe under key skew.

A plain window ``partitionBy(key).orderBy(ts)`` puts every row of a key in one
task; one crawler visitor or one session can hold a large share of all rows.
These helpers split each key's sequence into time buckets, compute neighbours
and running counts inside each (key, bucket), and stitch bucket boundaries
through a small table with one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def _bucket(ms: Column, bucket_ms: int) -> Column:
    return F.floor(ms / bucket_ms)


def with_neighbour(df: DataFrame, keys: list[str], order_ms: str, values: list[str], direction: str = "next",
                   tiebreak: list[str] | None = None, bucket_ms: int = DEFAULT_BUCKET_MS,
                   prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><value>`` holding the value of the next (or previous) row of the same key.

    Rows are ordered by ``order_ms`` then ``tiebreak``; the first/last row of a key
    gets NULLs.  The result has the same rows as ``df``.
    """
    tiebreak = tiebreak or []
    prefix = prefix or f"{direction}_"
    forward = direction == "next"
    order_cols = [F.col(order_ms), *[F.col(c) for c in tiebreak]]
    b = "_nb_bucket"
    staged = df.withColumn(b, _bucket(F.col(order_ms), bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(*order_cols)
    shift = F.lead if forward else F.lag
    staged = staged.withColumns({f"{prefix}{v}": shift(F.col(v)).over(w) for v in values})
    staged = staged.withColumn("_nb_edge", shift(F.lit(1)).over(w).isNull())

    order_struct = F.struct(*order_cols)
    value_struct = F.struct(*[F.col(v).alias(v) for v in values])
    pick = F.min_by if forward else F.max_by
    # Per (key, bucket): the row a neighbouring bucket would see first.
    entry = df.withColumn(b, _bucket(F.col(order_ms), bucket_ms)).groupBy(*keys, b).agg(
        pick(value_struct, order_struct).alias("_nb_entry")
    )
    w2 = Window.partitionBy(*keys).orderBy(F.col(b))
    entry = entry.withColumn("_nb_across", shift(F.col("_nb_entry")).over(w2)).drop("_nb_entry")

    inner = staged.where(~F.col("_nb_edge"))
    edge = staged.where(F.col("_nb_edge")).join(entry, [*keys, b], "left")
    edge = edge.withColumns({f"{prefix}{v}": F.col("_nb_across")[v] for v in values}).drop("_nb_across")
    return inner.unionByName(edge).drop(b, "_nb_edge")


def with_running_count(df: DataFrame, keys: list[str], order_ms: str, flag: str, out: str,
                       tiebreak: list[str] | None = None, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true up to and including this row, per key."""
    tiebreak = tiebreak or []
    b = "_rc_bucket"
    staged = df.withColumn(b, _bucket(F.col(order_ms), bucket_ms))
    w = Window.partitionBy(*keys, b).orderBy(F.col(order_ms), *[F.col(c) for c in tiebreak]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = staged.withColumn("_rc_inner", F.sum(F.col(flag).cast("long")).over(w))
    totals = staged.groupBy(*keys, b).agg(F.sum(F.col(flag).cast("long")).alias("_rc_total"))
    w2 = Window.partitionBy(*keys).orderBy(F.col(b)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_rc_offset", F.coalesce(F.sum("_rc_total").over(w2), F.lit(0))).drop("_rc_total")
    joined = staged.join(offsets, [*keys, b], "inner")
    return joined.withColumn(out, F.col("_rc_offset") + F.col("_rc_inner")).drop(b, "_rc_inner", "_rc_offset")


def with_rank_in_group(df: DataFrame, group: list[str], value: str, tiebreak: str, out: str,
                       buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position inside each group by ``value`` descending, then ``tiebreak`` ascending.

    One group may hold most rows (one catch-all route), so rows are split into
    value ranges from approximate quantiles: row numbers are taken inside each
    (group, range) and shifted by the number of rows in the higher ranges of the
    same group, taken from a small table with one row per (group, range).
    """
    spark = df.sparkSession
    buckets = buckets or max(2, 2 * spark.sparkContext.defaultParallelism)
    cuts = sorted(set(df.approxQuantile(value, [i / buckets for i in range(1, buckets)], 0.001)))
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (F.col(value) > F.lit(c)).cast("int")
    staged = df.withColumn("_rk_bucket", bucket)
    w = Window.partitionBy(*group, "_rk_bucket").orderBy(F.desc(value), F.asc(tiebreak))
    staged = staged.withColumn("_rk_local", F.row_number().over(w))
    sizes = staged.groupBy(*group, "_rk_bucket").agg(F.count(F.lit(1)).alias("_rk_n"))
    w2 = Window.partitionBy(*group).orderBy(F.desc("_rk_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(w2), F.lit(0))).drop("_rk_n")
    joined = staged.join(offsets, [*group, "_rk_bucket"])
    return joined.withColumn(out, (F.col("_rk_off") + F.col("_rk_local")).cast("bigint")).drop(
        "_rk_bucket", "_rk_local", "_rk_off"
    )
