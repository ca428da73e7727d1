"""Explicit schemas of the raw input tables and of the tables this package writes."""

from pyspark.sql import types as T

TRACKING_LOG = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("line", T.StringType()),
])

MEMBER_REGISTRY = T.StructType([
    T.StructField("member_id", T.StringType()),
    T.StructField("last_visit_date", T.DateType()),
    T.StructField("created", T.DateType()),
])

IP_RANGES = T.StructType([
    T.StructField("start_ip", T.LongType()),
    T.StructField("end_ip", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("area", T.StringType()),
])

REFERRER_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("rule_type", T.IntegerType()),
])

CALL_STREAM = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PRODUCT_FEED = T.StructType([T.StructField("line", T.StringType())])

PRODUCT_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

APP_LOG = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("logged_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SEARCH_LOG = T.StructType([T.StructField("value", T.StringType())])
TRAFFIC_LOG = T.StructType([T.StructField("value", T.StringType())])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("runtime", T.StringType()),
    T.StructField("issue", T.StringType()),
    T.StructField("shoot", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("actors", T.StringType()),
    T.StructField("directors", T.StringType()),
])

MOVIE_TAGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
])

# The day-partitioned event store written by the tracking ETL.
EVENT_STORE = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("browser_version", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("os_version", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("day", T.DateType()),
])

EVENT_STORE_COLUMNS = [
    "day", "ts", "event", "platform", "visitor_id", "session_id", "member_id", "url", "referrer", "title",
    "ip", "country", "province", "city", "browser", "browser_version", "os", "os_version", "params",
]

MIRRORED_CALLS = T.StructType([
    T.StructField("phone", T.StringType()),
    T.StructField("peer", T.StringType()),
    T.StructField("call_ts", T.TimestampType()),
    T.StructField("duration_s", T.IntegerType()),
    T.StructField("is_caller", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])
