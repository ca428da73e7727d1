"""Read the raw input tables of a folder with explicit schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside the folder.
Reading with a declared schema avoids inference passes and keeps column types
stable when a new day's files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmetrics import schemas

TABLE_SCHEMAS = {
    "tracking_log": schemas.TRACKING_LOG,
    "member_registry": schemas.MEMBER_REGISTRY,
    "ip_ranges": schemas.IP_RANGES,
    "referrer_rules": schemas.REFERRER_RULES,
    "call_stream": schemas.CALL_STREAM,
    "product_feed": schemas.PRODUCT_FEED,
    "product_ratings": schemas.PRODUCT_RATINGS,
    "app_log": schemas.APP_LOG,
    "search_log": schemas.SEARCH_LOG,
    "traffic_log": schemas.TRAFFIC_LOG,
    "movies": schemas.MOVIES,
    "movie_tags": schemas.MOVIE_TAGS,
    "documents": schemas.DOCUMENTS,
    "lineitem": schemas.LINEITEM,
    "part": schemas.PART,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; tables without a declared schema are read as stored."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a file stream.

    A table may be a single Parquet file or a folder of them; a single file is
    addressed through a one-name glob, which the file stream source accepts.
    """
    path = table_path(tables_dir, name)
    parent, _, leaf = path.rpartition("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{leaf}}}")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan yields fewer splits than cores.

    A raw log stored as one large row group is read by one task; parsing it is
    the expensive step, so it is worth one shuffle of the raw lines to use every
    core.  Inputs already split at least that finely are left alone.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
