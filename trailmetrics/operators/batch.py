"""General batch jobs over text and tables: traffic totals, word counts, indexes, joins, sorts, routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import strip_ws
from trailmetrics.operators.ordering import with_rank_in_group
from trailmetrics.sources.tables import spread

# ---- mobile traffic ----------------------------------------------------------


def parse_traffic(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """phone, up_bytes, down_bytes and ``kept`` for ragged tab-separated traffic lines.

    Trailing tabs are ignored.  The phone is field 2; upload and download bytes
    are the third and second fields from the end and must be non-negative
    integers; lines with fewer than three fields are dropped.
    """
    fields = F.split(F.regexp_replace(F.col(value_col), r"\t+\z", ""), "\t", -1)
    staged = spread(lines).withColumn("_f", fields)
    up_text = F.try_element_at(F.col("_f"), F.lit(-3))
    down_text = F.try_element_at(F.col("_f"), F.lit(-2))
    staged = staged.select(
        "*",
        F.try_element_at(F.col("_f"), F.lit(2)).alias("phone"),
        F.when(up_text.rlike(r"^\d+\z"), up_text.try_cast("bigint")).alias("up_bytes"),
        F.when(down_text.rlike(r"^\d+\z"), down_text.try_cast("bigint")).alias("down_bytes"),
    )
    kept = (F.size("_f") >= 3) & F.col("up_bytes").isNotNull() & F.col("down_bytes").isNotNull()
    return staged.withColumn("kept", F.coalesce(kept, F.lit(False))).drop("_f")


def load_traffic(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Kept traffic lines; the dropped count is reported through ``observation`` when given."""
    parsed = parse_traffic(lines)
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(~F.col("kept")).alias("dropped"),
                                F.count_if(F.col("kept")).alias("kept"))
    return parsed.where(F.col("kept")).select("phone", "up_bytes", "down_bytes")


def traffic_totals(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy("phone").agg(
        F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes")
    ).withColumn("total_bytes", F.col("up_bytes") + F.col("down_bytes"))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows in ``order`` with rank 1..n (a global top-k, taken per task then merged)."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_traffic(totals: DataFrame, n: int = 10) -> DataFrame:
    """The n phones with most total bytes; tied phones are separate rows ordered by phone."""
    out = top_n(totals, [F.desc("total_bytes"), F.asc("phone")], n)
    return out.select("rank", "phone", "total_bytes")


ROUTE_PREFIXES = ["136", "137", "138", "139"]


def traffic_route(phone: Column) -> Column:
    """0-3 for phones starting 136, 137, 138, 139; 4 for all others."""
    expr = None
    for i, prefix in enumerate(ROUTE_PREFIXES):
        expr = F.when(phone.startswith(prefix), F.lit(i)) if expr is None else expr.when(phone.startswith(prefix), F.lit(i))
    return expr.otherwise(F.lit(len(ROUTE_PREFIXES))).cast("int")


def sort_traffic_by_prefix(totals: DataFrame) -> DataFrame:
    """Totals with route and position in the route (1 = largest total, ties by phone).

    The catch-all route holds most phones, so positions are computed over value
    ranges rather than in one window per route.
    """
    routed = totals.withColumn("route", traffic_route(F.col("phone")))
    return with_rank_in_group(routed, ["route"], "total_bytes", "phone", "position").select(
        "route", "position", "phone", "up_bytes", "down_bytes", "total_bytes"
    )


def write_routed(routed: DataFrame, path: str) -> None:
    """One output folder per route, rows sorted by position inside it."""
    (routed.repartitionByRange("route", "position").sortWithinPartitions("route", "position")
        .write.mode("overwrite").partitionBy("route").parquet(path))


# ---- text ----------------------------------------------------------------------


def text_lines(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each non-NULL text (split on \\n, a trailing \\r removed)."""
    keep = keep or []
    return spread(docs).where(F.col(text_col).isNotNull()).select(
        *keep, F.explode(F.split(F.col(text_col), "\n", -1)).alias("_line")
    ).withColumn("line", F.regexp_replace("_line", "\r$", "")).drop("_line")


def space_tokens(line: Column) -> Column:
    """Split on single spaces; trailing empty tokens dropped, inner ones kept."""
    trimmed = F.regexp_replace(line, " +$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def whitespace_tokens(line: Column) -> Column:
    """Strip, then split on runs of white space; blank lines give no tokens."""
    stripped = strip_ws(line)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"(?U)\s+", -1))


def word_count(docs: DataFrame, mode: str = "whitespace", text_col: str = "text") -> DataFrame:
    """Count of each distinct word over all lines (case and Unicode kept)."""
    if mode not in ("space", "whitespace"):
        raise ValueError("mode must be 'space' or 'whitespace'")
    lines = text_lines(docs, text_col)
    tokens = space_tokens(F.col("line")) if mode == "space" else whitespace_tokens(F.col("line"))
    words = lines.select(F.explode(tokens).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def term_document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Occurrences of each word in each document (single-space tokens)."""
    lines = text_lines(docs, text_col, keep=[id_col])
    words = lines.select(F.col(id_col).alias("doc_id"), F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences"))


def inverted_index(term_counts: DataFrame) -> DataFrame:
    """word, documents, postings: ``doc_id-->occurrences`` joined by tabs in doc_id order."""
    grouped = term_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sort_array(F.collect_list(F.struct("doc_id", "occurrences"))).alias("_p"),
    )
    postings = F.array_join(
        F.transform("_p", lambda p: F.concat(p["doc_id"].cast("string"), F.lit("-->"), p["occurrences"].cast("string"))),
        "\t",
    )
    return grouped.select("word", "documents", postings.alias("postings"))


def write_index_text(index: DataFrame, path: str) -> None:
    """The index as text: ``word<TAB>postings``, one word per line."""
    index.select(F.concat_ws("\t", "word", "postings").alias("value")).write.mode("overwrite").text(path)


def count_by_line_key(lines: DataFrame, sep: str = " ", value_col: str = "value") -> DataFrame:
    """Lines per key, the key being the text before the first ``sep`` (the whole line without it)."""
    key = F.substring_index(F.col(value_col), sep, 1)
    return lines.select(key.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("lines"))


def route_by_keyword(lines: DataFrame, keyword: str = "ERROR", value_col: str = "value") -> DataFrame:
    route = F.when(F.instr(F.col(value_col), keyword) > 0, F.lit("match")).otherwise(F.lit("other"))
    return lines.select(route.alias("route"), F.col(value_col).alias("line"))


def write_routes(routed: DataFrame, path: str) -> None:
    """One folder per route, lines sorted inside it (a range-partitioned sort, no single task)."""
    (routed.repartitionByRange("route", "line").sortWithinPartitions("route", "line")
        .write.mode("overwrite").partitionBy("route").parquet(path))


def clean_log_lines(lines: DataFrame, min_fields: int = 12, observation: Observation | None = None,
                    value_col: str = "value") -> DataFrame:
    """Lines with at least ``min_fields`` single-space fields (trailing empty fields dropped)."""
    n = F.size(F.split(F.regexp_replace(F.col(value_col), " +$", ""), " ", -1))
    staged = lines.withColumn("_keep", n >= min_fields)
    if observation is not None:
        staged = staged.observe(observation, F.count_if(F.col("_keep")).alias("kept"),
                                F.count_if(~F.col("_keep")).alias("dropped"))
    return staged.where("_keep").select("msg_offset", F.col(value_col).alias("line"))


# ---- joins and sorts over order tables -------------------------------------------

def join_orders_products(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Left join of order lines to product names by product id (reduce-side join)."""
    orders = lineitem.select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("pid"),
                             F.col("l_quantity").alias("amount"))
    products = part.select(F.col("p_partkey").alias("pid"), F.col("p_name").alias("name"))
    return orders.join(products, "pid", "left").select("order_id", "pid", "amount", "name")


def broadcast_lookup(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Full order rows plus the product name from a small product table.

    Spark holds the table in the memory of every executor if its size allows, and
    joins by a shuffle if not.
    """
    products = part.select(F.col("p_partkey").alias("l_partkey"), "p_name")
    rows = lineitem.select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice")
    return rows.join(products, "l_partkey", "left").select(
        "l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice", "p_name"
    )


def sort_order_lines(lineitem: DataFrame, k: int | None = None) -> DataFrame:
    """Order lines sorted by order and, within it, by price descending (ties product, line), with their position."""
    lines = lineitem.select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product"),
                            F.col("l_extendedprice").alias("price"), "l_linenumber")
    w = Window.partitionBy("order_id").orderBy(F.desc("price"), F.asc("product"), F.asc("l_linenumber"))
    out = lines.withColumn("position", F.row_number().over(w).cast("bigint"))
    if k is not None:
        out = out.where(F.col("position") <= k)
    return out.select("order_id", "position", "product", "price").orderBy("order_id", "position")
