"""Call-record jobs over a folder holding ``call_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmetrics import schemas
from trailmetrics.operators import calls
from trailmetrics.session import fresh_work_path, inputs_fingerprint, path_exists, work_path
from trailmetrics.sources.sinks import publish_loaded
from trailmetrics.sources.tables import read_table, spread, table_path


def _messages(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "call_stream"))


def load_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calls table, replacing the previous version; rejected messages are quarantined with their reason."""
    messages = _messages(spark, tables_dir)
    calls.rejected_calls(messages).write.mode("overwrite").partitionBy("reason").parquet(fresh_work_path(spark, "call_rejects"))
    read = Observation("calls")
    return publish_loaded(calls.load_calls(messages, read), read, "calls", tables_dir)


def mirror_calls(spark, tables_dir):
    return calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir)))


def call_store_path(spark: SparkSession, tables_dir: str) -> str:
    """The month/bucket call store for this input, written once per input version."""
    path = work_path(spark, "call_store", inputs_fingerprint([table_path(tables_dir, "call_stream")]))
    if not path_exists(spark, f"{path}/_SUCCESS"):
        calls.write_call_store(calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir))), path)
    return path


def open_call_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MIRRORED_CALLS).parquet(path)


def call_store_layout(spark, tables_dir):
    path = fresh_work_path(spark, "call_store")
    calls.write_call_store(calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir))), path)
    return open_call_store(spark, path).select("phone", "peer", "call_ts", "duration_s", "is_caller", "month", "bucket")


def calls_in_months(spark, tables_dir, phone: str | None = None, start: str = "202301", end: str = "202412"):
    store = open_call_store(spark, call_store_path(spark, tables_dir))
    if phone is None:
        row = store.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("phone")).first()
        phone = row["phone"] if row else ""
    rows = calls.calls_in_months(store, phone, start, end)
    return rows.select("phone", "peer", "call_ts", "duration_s", "is_caller", "month")


def call_totals(spark, tables_dir):
    """Totals per phone and period, also written for export to the reporting database."""
    totals = calls.call_totals(calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir))))
    path = fresh_work_path(spark, "call_totals")
    totals.write.mode("overwrite").partitionBy("grain").parquet(path)
    return spark.read.schema(totals.schema).parquet(path).select("phone", "grain", "period", "calls", "duration_s")


def call_facts(spark, tables_dir):
    """Facts keyed by user and date ids; both dimensions and the facts are written."""
    totals = calls.call_totals(calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir))))
    base = fresh_work_path(spark, "call_facts")
    calls.users_dimension(totals).write.parquet(f"{base}/users")
    calls.dates_dimension(totals).write.parquet(f"{base}/dates")
    users = spark.read.parquet(f"{base}/users")
    dates = spark.read.parquet(f"{base}/dates")
    calls.call_facts(totals, users, dates).write.parquet(f"{base}/facts")
    return spark.read.parquet(f"{base}/facts").select("user_id", "date_id", "phone", "date_key", "calls", "duration_s")


def monthly_call_report(spark, tables_dir, phone: str | None = None, year: int = 2024):
    totals = calls.call_totals(calls.mirror_calls(calls.load_calls(_messages(spark, tables_dir))))
    phone = phone or calls.busiest_phone(totals) or ""
    return calls.monthly_report(totals, phone, year).select("phone", "month", "calls", "duration_s")


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

LOADED_CALLS_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f FROM call_stream WHERE value <> ''),
v AS (
  SELECT f[1] AS caller, f[2] AS callee,
         CASE WHEN regexp_full_match(f[3], '[0-9]{14}') THEN try_strptime(f[3], '%Y%m%d%H%M%S') END AS call_ts,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS duration_s
  FROM f WHERE len(f) = 4
)
SELECT DISTINCT caller, callee, call_ts, duration_s FROM v WHERE call_ts IS NOT NULL AND duration_s IS NOT NULL
"""

MIRRORED_CALLS_SQL = f"""
WITH c AS ({LOADED_CALLS_SQL})
SELECT caller AS phone, callee AS peer, call_ts, duration_s, 1 AS is_caller FROM c
UNION ALL
SELECT callee, caller, call_ts, duration_s, 0 FROM c
"""

CALL_TOTALS_SQL = f"""
WITH m AS ({MIRRORED_CALLS_SQL}),
p AS (
  SELECT phone, 'year' AS grain, strftime(call_ts, '%Y') AS period, duration_s FROM m
  UNION ALL SELECT phone, 'month', strftime(call_ts, '%Y%m'), duration_s FROM m
  UNION ALL SELECT phone, 'day', strftime(call_ts, '%Y%m%d'), duration_s FROM m
)
SELECT phone, grain, period, count(*)::BIGINT AS calls, sum(duration_s)::BIGINT AS duration_s FROM p
GROUP BY phone, grain, period
"""

MONTHLY_CALL_REPORT_SQL = f"""
WITH t AS ({CALL_TOTALS_SQL}),
top AS (SELECT phone FROM t WHERE grain = 'year' GROUP BY phone ORDER BY sum(calls) DESC, phone LIMIT 1)
SELECT phone, CAST(substr(period, 5, 2) AS INTEGER) AS month, calls, duration_s FROM t
WHERE grain = 'month' AND phone = (SELECT phone FROM top) AND starts_with(period, '2024')
"""
