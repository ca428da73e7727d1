"""File-level jobs: packing many small files into one container, and re-compressing text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

CODEC_BY_EXTENSION = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate", "": "none"}
OUTPUT_CODECS = ["gzip", "bzip2", "deflate", "none"]
#: What opening a file counts for when files are dealt to tasks. Spark's own 4 MB would give every task, and so every file written, 32 small files.
OPEN_COST_BYTES = 64 * 1024


def _small_file_reader(spark: SparkSession) -> DataFrameReader:
    """Reads all files below a folder, thousands of small ones in a task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", OPEN_COST_BYTES)
    return session.read.option("recursiveFileLookup", "true")


def pack_small_files(spark: SparkSession, src: str, out: str, glob: str | None = None) -> DataFrame:
    """Pack every file under ``src`` into one Parquet container keyed by path.

    Files are read whole (``binaryFile``), so the container holds (path, length,
    content) rows; many small files become a few large ones.
    """
    reader = _small_file_reader(spark).format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(src).select("path", "length", "content")
    files.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def input_codec(path: str) -> str:
    """The codec a text file is stored with, from its extension."""
    _, ext = os.path.splitext(path)
    return CODEC_BY_EXTENSION.get(ext, "none")


def recompress_text(spark: SparkSession, src: str, dst: str, codec: str = "bzip2") -> DataFrame:
    """Rewrite the text dataset at ``src`` with ``codec``.

    Spark's text reader picks the input codec from each file's extension
    (.gz, .bz2, .deflate or none), so mixed inputs are read correctly; the
    output codec is set explicitly.  Returns the lines read back from ``dst``.
    """
    if codec not in OUTPUT_CODECS:
        raise ValueError(f"codec must be one of {OUTPUT_CODECS}")
    lines = _small_file_reader(spark).text(src).select("value")
    lines.write.mode("errorifexists").option("compression", codec).text(dst)
    return spark.read.text(dst).withColumn("file", F.input_file_name())
