"""General batch jobs: traffic logs, documents, application logs and order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from trailmetrics.operators import batch
from trailmetrics.session import fresh_work_path
from trailmetrics.sources.sinks import publish_loaded
from trailmetrics.sources.tables import read_table


def _traffic(spark, tables_dir):
    return batch.load_traffic(read_table(spark, tables_dir, "traffic_log"))


def load_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic table, replacing the previous version."""
    read = Observation("traffic")
    return publish_loaded(batch.load_traffic(read_table(spark, tables_dir, "traffic_log"), read), read, "traffic", tables_dir)


def traffic_totals(spark, tables_dir):
    return batch.traffic_totals(_traffic(spark, tables_dir))


def top_traffic(spark, tables_dir, n: int = 10):
    return batch.top_traffic(batch.traffic_totals(_traffic(spark, tables_dir)), n)


def sort_traffic_by_prefix(spark, tables_dir):
    """Routed totals, written one folder per route, read back."""
    routed = batch.sort_traffic_by_prefix(batch.traffic_totals(_traffic(spark, tables_dir)))
    path = fresh_work_path(spark, "traffic_routes")
    batch.write_routed(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select("route", "position", "phone", "up_bytes", "down_bytes", "total_bytes")


def word_count(spark, tables_dir, mode: str = "whitespace"):
    return batch.word_count(read_table(spark, tables_dir, "documents"), mode)


def term_document_counts(spark, tables_dir):
    return batch.term_document_counts(read_table(spark, tables_dir, "documents"))


def inverted_index(spark, tables_dir):
    """The index, also written as text with one word per line."""
    index = batch.inverted_index(batch.term_document_counts(read_table(spark, tables_dir, "documents")))
    path = fresh_work_path(spark, "inverted_index")
    index.write.parquet(path)
    stored = spark.read.parquet(path)
    batch.write_index_text(stored, f"{path}-text")
    return stored.select("word", "documents", "postings")


def count_by_line_key(spark, tables_dir, sep: str = " "):
    return batch.count_by_line_key(read_table(spark, tables_dir, "app_log"), sep)


def route_by_keyword(spark, tables_dir, keyword: str = "ERROR"):
    routed = batch.route_by_keyword(read_table(spark, tables_dir, "app_log"), keyword)
    path = fresh_work_path(spark, "routes")
    batch.write_routes(routed, path)
    return spark.read.schema(routed.schema).parquet(path).select("route", "line")


def clean_log_lines(spark, tables_dir, min_fields: int = 12):
    """Access-log lines with enough fields, as a table that replaces the previous version."""
    read = Observation("log_lines")
    return publish_loaded(batch.clean_log_lines(read_table(spark, tables_dir, "app_log"), min_fields, read), read, "log_lines", tables_dir)


def join_orders_products(spark, tables_dir):
    return batch.join_orders_products(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))


def broadcast_lookup(spark, tables_dir):
    return batch.broadcast_lookup(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))


def sort_order_lines(spark, tables_dir, k: int | None = None):
    return batch.sort_order_lines(read_table(spark, tables_dir, "lineitem"), k)


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

LOADED_TRAFFIC_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM traffic_log)
SELECT f[2] AS phone, TRY_CAST(f[-3] AS BIGINT) AS up_bytes, TRY_CAST(f[-2] AS BIGINT) AS down_bytes
FROM f
WHERE len(f) >= 3 AND regexp_full_match(f[-3], '[0-9]+') AND regexp_full_match(f[-2], '[0-9]+')
  AND TRY_CAST(f[-3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[-2] AS BIGINT) IS NOT NULL
"""

TRAFFIC_TOTALS_SQL = f"""
WITH t AS ({LOADED_TRAFFIC_SQL})
SELECT phone, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes,
       (sum(up_bytes) + sum(down_bytes))::BIGINT AS total_bytes
FROM t GROUP BY phone
"""

TOP_TRAFFIC_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_bytes DESC, phone)::INT AS rank, phone, total_bytes FROM t
) WHERE rank <= 10
"""

TRAFFIC_BY_PREFIX_SQL = f"""
WITH t AS ({TRAFFIC_TOTALS_SQL}),
r AS (SELECT *, CASE WHEN starts_with(phone, '136') THEN 0 WHEN starts_with(phone, '137') THEN 1
                     WHEN starts_with(phone, '138') THEN 2 WHEN starts_with(phone, '139') THEN 3 ELSE 4 END AS route
      FROM t)
SELECT route::INT AS route, row_number() OVER (PARTITION BY route ORDER BY total_bytes DESC, phone)::BIGINT AS position,
       phone, up_bytes, down_bytes, total_bytes
FROM r
"""

_DOC_LINES = r"""
SELECT doc_id, regexp_replace(line, '\r$', '') AS line
FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
"""

WORD_COUNT_WHITESPACE_SQL = f"""
WITH l AS ({_DOC_LINES}),
w AS (SELECT unnest(regexp_split_to_array(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '\\s+')) AS word
      FROM l WHERE trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) <> '')
SELECT word, count(*)::BIGINT AS count FROM w GROUP BY word
"""

_SPACE_TOKENS = f"""
WITH l AS ({_DOC_LINES}),
t AS (SELECT doc_id, rtrim(line, ' ') AS line FROM l)
SELECT doc_id, unnest(string_split(line, ' ')) AS word FROM t WHERE line <> ''
"""

TERM_DOCUMENT_COUNTS_SQL = f"""
WITH w AS ({_SPACE_TOKENS})
SELECT word, doc_id, count(*)::BIGINT AS occurrences FROM w GROUP BY word, doc_id
"""

INVERTED_INDEX_SQL = f"""
WITH c AS ({TERM_DOCUMENT_COUNTS_SQL})
SELECT word, count(*)::BIGINT AS documents,
       string_agg(CAST(doc_id AS VARCHAR) || '-->' || CAST(occurrences AS VARCHAR), chr(9) ORDER BY doc_id) AS postings
FROM c GROUP BY word
"""

LINE_KEY_COUNTS_SQL = r"""
SELECT CASE WHEN strpos(value, ' ') > 0 THEN substr(value, 1, strpos(value, ' ') - 1) ELSE value END AS key,
       count(*)::BIGINT AS lines
FROM app_log GROUP BY 1
"""

ORDERS_WITH_PRODUCTS_SQL = """
SELECT l.l_orderkey AS order_id, l.l_partkey AS pid, l.l_quantity AS amount, p.p_name AS name
FROM lineitem l LEFT JOIN part p ON l.l_partkey = p.p_partkey
"""

ORDER_ROWS_WITH_NAMES_SQL = """
SELECT l.l_orderkey, l.l_partkey, l.l_linenumber, l.l_quantity, l.l_extendedprice, p.p_name
FROM lineitem l LEFT JOIN part p ON l.l_partkey = p.p_partkey
"""

SORTED_ORDER_LINES_SQL = """
SELECT l_orderkey AS order_id,
       row_number() OVER (PARTITION BY l_orderkey ORDER BY l_extendedprice DESC, l_partkey, l_linenumber)::BIGINT AS position,
       l_partkey AS product, l_extendedprice AS price
FROM lineitem
"""

KEYWORD_ROUTES_SQL = """
SELECT CASE WHEN strpos(value, 'ERROR') > 0 THEN 'match' ELSE 'other' END AS route, value AS line FROM app_log
"""

LONG_LOG_LINES_SQL = """
SELECT msg_offset, value AS line FROM app_log
WHERE len(string_split(rtrim(value, ' '), ' ')) >= 12
"""
