"""Call-detail records: parsing, the two-sided view, the month/bucket store and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailmetrics.functions.timeparts import utc_day_from_seconds

STORE_BUCKETS = 6
CALL_COLUMNS = ["caller", "callee", "call_ts", "duration_s"]


def parse_call_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add caller, callee, call_ts, duration_s and ``reason`` (NULL when accepted).

    Trailing tabs are ignored; the rest must split on tab into exactly four
    fields; the time must be 14 digits ``yyyyMMddHHmmss`` forming a valid UTC
    date-time and the duration must be digits.
    """
    text = F.regexp_replace(F.col(value_col), r"\t+\z", "")
    fields = F.split(text, "\t", -1)
    staged = messages.withColumn("_f", fields)

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i))

    time_text = field(3)
    duration_text = field(4)
    call_ts = F.when(
        time_text.rlike(r"^\d{14}\z"),
        F.try_to_timestamp(F.concat(time_text, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )
    duration = F.when(duration_text.rlike(r"^\d+\z"), duration_text.try_cast("int"))
    staged = staged.select(
        "*", field(1).alias("caller"), field(2).alias("callee"),
        call_ts.alias("call_ts"), duration.alias("duration_s"),
    )
    reason = (
        F.when(F.coalesce(F.col(value_col), F.lit("")) == "", F.lit("empty"))
        .when(F.size("_f") != 4, F.lit("field_count"))
        .when(F.col("call_ts").isNull(), F.lit("bad_time"))
        .when(F.col("duration_s").isNull(), F.lit("bad_duration"))
    )
    return staged.withColumn("reason", reason).drop("_f")


def load_calls(messages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Distinct well-formed calls: redeliveries of the same four fields collapse to one."""
    parsed = parse_call_messages(messages)
    if observation is not None:
        parsed = parsed.observe(observation, F.count("*").alias("read"), F.count_if(F.col("reason").isNull()).alias("kept"),
                                F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    return parsed.where(F.col("reason").isNull()).select(*CALL_COLUMNS).distinct()


def rejected_calls(messages: DataFrame) -> DataFrame:
    return parse_call_messages(messages).where(F.col("reason").isNotNull()).select("msg_offset", "value", "reason")


def mirror_calls(calls: DataFrame) -> DataFrame:
    """One row for the caller (is_caller 1) and one swapped row for the callee (is_caller 0)."""
    both = F.array(
        F.struct(F.col("caller").alias("phone"), F.col("callee").alias("peer"), "call_ts", "duration_s",
                 F.lit(1).alias("is_caller")),
        F.struct(F.col("callee").alias("phone"), F.col("caller").alias("peer"), "call_ts", "duration_s",
                 F.lit(0).alias("is_caller")),
    )
    return calls.select(F.inline(both))


def _utc_date(ts: Column) -> Column:
    return utc_day_from_seconds(F.unix_seconds(ts))


def call_month(ts: Column) -> Column:
    """yyyyMM of a timestamp in UTC."""
    return F.date_format(_utc_date(ts), "yyyyMM")


def store_bucket(phone: Column, month: Column, buckets: int = STORE_BUCKETS) -> Column:
    """Bucket from the last four digits of the phone and the month: one subscriber-month, one bucket."""
    return F.pmod(F.xxhash64(F.substring(phone, -4, 4), month), F.lit(buckets)).cast("int")


def with_store_layout(mirrored: DataFrame, buckets: int = STORE_BUCKETS) -> DataFrame:
    month = call_month(F.col("call_ts"))
    return mirrored.withColumn("month", month).withColumn("bucket", store_bucket(F.col("phone"), F.col("month"), buckets))


def write_call_store(mirrored: DataFrame, path: str, buckets: int = STORE_BUCKETS, mode: str = "overwrite",
                     files_per_folder: int = 8) -> None:
    """Write mirrored calls partitioned by month and bucket, phone-sorted inside each file.

    Rows of a folder are spread over ``files_per_folder`` writers by a hash of
    phone and call time, so a very busy number does not become one task.
    """
    laid_out = with_store_layout(mirrored, buckets)
    (laid_out.repartition("month", "bucket", F.pmod(F.xxhash64("phone", "call_ts"), F.lit(files_per_folder)))
        .sortWithinPartitions("phone", "call_ts")
        .write.mode(mode).partitionBy("month", "bucket").parquet(path))


def month_span(start: str, end: str) -> list[str]:
    """Every yyyyMM from ``start`` through ``end``."""
    y, m = int(start[:4]), int(start[4:])
    out = []
    while y * 100 + m <= int(end):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def calls_in_months(store: DataFrame, phone: str, start: str, end: str, buckets: int = STORE_BUCKETS) -> DataFrame:
    """One subscriber's stored rows for whole months, both ends included.

    The filter names each month and the single bucket that subscriber-month
    lives in, so only those folders are listed and read.
    """
    months = month_span(start, end)
    if not months:
        return store.where(F.lit(False))
    spark = store.sparkSession
    pairs = spark.createDataFrame([(m,) for m in months], "month string").select(
        "month", store_bucket(F.lit(phone), F.col("month"), buckets).alias("bucket")
    ).collect()
    cond = None
    for row in pairs:
        c = (F.col("month") == row["month"]) & (F.col("bucket") == row["bucket"])
        cond = c if cond is None else cond | c
    return store.where(cond & (F.col("phone") == phone))


def call_totals(mirrored: DataFrame) -> DataFrame:
    """Calls and seconds per phone at year, month and day grain, each call credited to both parties."""
    day = _utc_date(F.col("call_ts"))
    periods = F.array(
        F.struct(F.lit("year").alias("grain"), F.date_format(day, "yyyy").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format(day, "yyyyMM").alias("period")),
        F.struct(F.lit("day").alias("grain"), F.date_format(day, "yyyyMMdd").alias("period")),
    )
    expanded = mirrored.select("phone", "duration_s", F.inline(periods))
    return expanded.groupBy("phone", "grain", "period").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_s").cast("bigint").alias("duration_s")
    )


def date_parts(totals: DataFrame) -> DataFrame:
    """year, month, day strings of a period, '' for the parts its grain lacks (month, day unpadded)."""
    p = F.col("period")
    return totals.withColumns({
        "year": F.substring(p, 1, 4),
        "month": F.when(F.length(p) >= 6, F.substring(p, 5, 2).cast("int").cast("string")).otherwise(F.lit("")),
        "day": F.when(F.length(p) >= 8, F.substring(p, 7, 2).cast("int").cast("string")).otherwise(F.lit("")),
    })


def date_key(year: Column, month: Column, day: Column) -> Column:
    """year + 2-digit month + 2-digit day, empty parts staying empty."""
    def pad(c):
        return F.when(c == "", F.lit("")).otherwise(F.lpad(c, 2, "0"))
    return F.concat(year, pad(month), pad(day))


def users_dimension(totals: DataFrame) -> DataFrame:
    """id, tel: one positive id per distinct phone (ids unique, not dense)."""
    return totals.select(F.col("phone").alias("tel")).distinct().select(
        (F.monotonically_increasing_id() + 1).alias("id"), "tel"
    )


def dates_dimension(totals: DataFrame) -> DataFrame:
    """id, year, month, day: one positive id per distinct period."""
    return date_parts(totals).select("year", "month", "day").distinct().select(
        (F.monotonically_increasing_id() + 1).alias("id"), "year", "month", "day"
    )


def call_facts(totals: DataFrame, users: DataFrame, dates: DataFrame) -> DataFrame:
    """Totals with phone and period replaced by the dimension ids."""
    parts = date_parts(totals)
    joined = parts.join(users.select(F.col("id").alias("user_id"), F.col("tel").alias("phone")), "phone") \
        .join(dates.select(F.col("id").alias("date_id"), "year", "month", "day"), ["year", "month", "day"])
    return joined.select(
        "user_id", "date_id", "phone", date_key(F.col("year"), F.col("month"), F.col("day")).alias("date_key"),
        "calls", "duration_s",
    )


def monthly_report(totals: DataFrame, phone: str, year: int) -> DataFrame:
    """One subscriber's month rows for a year: month 1-12, calls, seconds."""
    rows = totals.where((F.col("phone") == phone) & (F.col("grain") == "month") & F.col("period").startswith(f"{year:04d}"))
    return rows.select("phone", F.substring("period", 5, 2).cast("int").alias("month"), "calls", "duration_s")


def busiest_phone(totals: DataFrame) -> str | None:
    """Phone with most calls (year rows), ties to the smallest phone string."""
    row = totals.where(F.col("grain") == "year").groupBy("phone").agg(F.sum("calls").alias("n")) \
        .orderBy(F.desc("n"), F.asc("phone")).select("phone").first()
    return row["phone"] if row else None
