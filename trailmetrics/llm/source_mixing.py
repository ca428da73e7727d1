"""Mix sources to target weights by weighted random selection.

A source whose target is larger than its size is first taken in complete epochs. The rest is a
weighted sample without replacement: every document gets an exponential key divided by its quality
weight (Efraimidis and Spirakis), and the documents with the smallest keys are taken while they fit the
word budget; the document that fits the remaining gap best closes it. The running sum is exact but never sorts a whole source in one task: keys are counted
in buckets, and only the bucket in which the budget ends is sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.llm.storage import write_and_read

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
LEAST_QUALITY = 0.1


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")


def text_quality(text: Column) -> Column:
    """A quality weight in (0, 1]: it falls with the share of markup symbols."""
    text = F.coalesce(text, F.lit(""))
    return F.lit(1.0) - 5 * F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / (F.length(text) + 1)


def _with_keys(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``docs`` as a struct ``row`` beside its source, size and random key.

    The key depends on the id, the text and the seed only, so reruns agree.
    """
    text = F.col(text_col)
    quality = F.least(F.lit(1.0), F.greatest(F.lit(LEAST_QUALITY), text_quality(text)))
    chance = (F.shiftrightunsigned("tie", 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return (
        docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(source_col).alias("name")).alias("source"),
                    F.xxhash64(F.col(id_col), text, F.lit(seed)).alias("tie"), word_count(text).alias("size"), quality.alias("quality"))
        .withColumn("key", -F.log(chance) / F.col("quality"))
    )


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word targets of all sources from ``source, source_size``.

    Sources in code-point order, null last, get the ``weights`` in turn and share ``total_share`` of all
    words. A target above ``max_epochs`` times its source's size is cut to it, and the others share the rest.
    """
    order = F.col("source.name").asc_nulls_last()
    placed = write_and_read(sizes.repartitionByRange(order).sortWithinPartitions(order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "mix-sources")
    before, starts = 0, []
    for part, rows in sorted(tuple(r) for r in placed.groupBy("part").count().collect()):
        starts += [F.lit(part), F.lit(before)]
        before += rows
    rank = F.col("at") + (F.element_at(F.create_map(*starts), F.col("part")) if starts else F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    weighed = placed.select("source", "source_size", weight.alias("weight"))
    total = total_share * (placed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        capped = F.col("source_size") * max_epochs <= F.col("weight") * level
        row = weighed.agg(F.sum(F.when(capped, F.col("source_size") * max_epochs)), F.sum(F.when(~capped, F.col("weight"))),
                          F.count_if(capped)).first()
        if row[1] is None or row[2] == full:
            break
        full = row[2]
        level = max(level, (total - (row[0] or 0.0)) / row[1])
    return weighed.select("source", "source_size", F.least(F.col("source_size") * F.lit(max_epochs), F.col("weight") * F.lit(level)).alias("target"))


def _selection(keyed: DataFrame, **options: object) -> DataFrame:
    """For each source: its target, its complete epochs and where in the order of keys the last one ends."""
    slim = write_and_read(keyed.select("source", "tie", "size", "key"), "mix-keys")
    buckets = max(1, math.isqrt(slim.count()))
    bucket = F.floor((1 - F.exp(-F.col("key") * LEAST_QUALITY)) * buckets)
    slim = slim.withColumn("bucket", bucket)
    counted = write_and_read(slim.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-buckets")
    targets = source_targets(counted.groupBy("source").agg(F.sum("words").alias("source_size")), **options)
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = write_and_read(targets.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = counted.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(targets.select("source", "budget"), "source").where(
        (F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words"))).select("source", "bucket", "before", "budget")
    upto = Window.partitionBy("source").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0)
    inside = slim.join(last, ["source", "bucket"]).withColumn("sum", F.col("before") + F.sum("size").over(upto))
    ends = inside.where(F.col("sum") <= F.col("budget")).groupBy("source").agg(F.max(F.struct("key", "tie", "sum")).alias("end"))
    plan = write_and_read(
        targets.join(last.select("source", "bucket", "before"), "source", "left").join(ends, "source", "left")
        .select("source", "source_size", "target", "epochs", (F.col("bucket") / buckets).alias("from"), F.struct("end.key", "end.tie").alias("end"),
                (F.col("budget") - F.coalesce("end.sum", "before")).alias("gap")), "mix-order")
    misfit = F.abs(F.col("size") - F.col("gap"))
    closing = slim.join(plan, "source").where(~_in_order() & (misfit < F.col("gap"))).groupBy("source").agg(
        F.min_by("tie", F.struct(misfit, "key", "tie")).alias("closing"))
    return write_and_read(plan.drop("gap").join(closing, "source", "left"), "mix-plan")


def _in_order() -> Column:
    """Whether a document's key comes before the point where its source's budget ends."""
    earlier_bucket = 1 - F.exp(-F.col("key") * LEAST_QUALITY) < F.col("from")
    return F.coalesce(earlier_bucket | (F.struct("key", "tie") <= F.col("end")), F.lit(False))


def _copies(keyed: DataFrame, selection: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document."""
    chosen = _in_order() | F.coalesce(F.col("tie") == F.col("closing"), F.lit(False))
    return keyed.join(selection, "source").withColumn("copies", F.col("epochs") + chosen.cast("long"))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, **options: object) -> DataFrame:
    """How many words of each document the mix takes: ``doc_id, size, source_size, target, taken``.

    One row per input row. Null and empty texts have no words, so nothing is taken of them. Rows that repeat
    id and text share one key and are taken or left together. Null is a source of its own. ``options`` are
    those of ``source_targets``. Other columns of the input are ignored.
    """
    keyed = _with_keys(docs.select(id_col, text_col, source_col), id_col, text_col, source_col, seed).withColumn("doc_id", F.col(f"row.{id_col}"))
    slim = write_and_read(keyed.select("doc_id", "source", "tie", "size", "key"), "mix-sizes")
    return _copies(slim, _selection(slim, **options)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 1, **options: object) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns as they are.

    Documents without words count nothing towards a target and follow their source's selection.
    """
    keyed = _with_keys(docs, id_col, text_col, source_col, seed)
    return _copies(keyed, _selection(keyed, **options)).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
