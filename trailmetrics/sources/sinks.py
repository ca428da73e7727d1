"""Table sinks: day-replacing KPI tables and versioned snapshots committed last.

Parquet has no MERGE and no atomic overwrite.  A snapshot is written into a new
``version=<id>`` folder; only when the write has finished is a small
``_COMMITTED/<id>`` marker added, so readers never see a half-written table and a
failed job leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from trailmetrics.session import fresh_work_path, work_path

COMMITS = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small new file (never replacing an existing one)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, e.g. to flag a finished table."""
    _create_file(spark, path, text)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def committed(spark: SparkSession, base: str) -> list[str]:
    """Names of the published versions or parts of the table at ``base``."""
    return list_folder(spark, f"{base.rstrip('/')}/{COMMITS}")


def _latest_commit(spark: SparkSession, base: str) -> str | None:
    names = committed(spark, base)
    return max(names) if names else None


def write_daily(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write rows partitioned by day; the days present replace their earlier rows only."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col).parquet(path))


def published_path(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The fixed place of a published table about the inputs in ``tables_dir``."""
    return work_path(spark, "published", hashlib.sha1(tables_dir.encode()).hexdigest()[:16], name)


def publish_daily(df: DataFrame, name: str, tables_dir: str, day_col: str = "day") -> DataFrame:
    """Publish rows in a table that later runs go on with; they replace the earlier rows of their days.

    Returns the rows as first written aside, so they stay readable when a later run replaces them.
    """
    spark = df.sparkSession
    staged = fresh_work_path(spark, name)
    df.write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    write_daily(rows, published_path(spark, name, tables_dir), day_col)
    return rows


def publish_loaded(df: DataFrame, observation: Observation, name: str, tables_dir: str) -> DataFrame:
    """Replace the loaded table ``name``, and beside it the line counts that ``observation`` gathers while it is written.

    Returns the rows of the version just written.
    """
    spark = df.sparkSession
    version = write_snapshot(df, published_path(spark, name, tables_dir))
    counts = spark.createDataFrame([(outcome, int(lines or 0)) for outcome, lines in observation.get.items()], "outcome string, lines bigint")
    write_snapshot(counts.coalesce(1), published_path(spark, f"{name}_report", tables_dir))
    return spark.read.schema(df.schema).parquet(version).select(*df.columns)


def write_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of the table at ``base`` and publish it last; returns its folder.

    Publishing adds a ``_COMMITTED/<version>`` marker once the data is complete;
    readers take the newest committed version, so nothing is ever deleted or
    overwritten in place.
    """
    spark = df.sparkSession
    version = f"version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{base.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _create_file(spark, f"{base.rstrip('/')}/{COMMITS}/{version}")
    return target


def current_snapshot(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest published version of the table at ``base``, or None."""
    version = _latest_commit(spark, base)
    return f"{base.rstrip('/')}/{version}" if version else None


def read_snapshot(spark: SparkSession, base: str, schema=None) -> DataFrame:
    folder = current_snapshot(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no published version under {base}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


JDBC_BATCH_ROWS = 500


def jdbc_export(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
                batch_rows: int = JDBC_BATCH_ROWS, partitions: int | None = None) -> None:
    """Write a result table to a relational reporting database in batched transactions.

    Each task opens one connection and inserts ``batch_rows`` rows per round
    trip inside a transaction; ``partitions`` caps the number of concurrent
    connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").mode(mode)
        .option("url", url).option("dbtable", table)
        .option("batchsize", batch_rows).option("isolationLevel", "READ_COMMITTED")
        .options(**(properties or {}))
        .save())


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a table (for example a dimension table) back from the reporting database."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()
