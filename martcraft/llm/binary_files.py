"""Whole binary files written and read by Spark itself, on any storage it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_files(rows: DataFrame, column: str, path: str, trailer: bytes) -> None:
    """Write each row's bytes, followed by ``trailer``, as one file of the new folder ``path``.

    The text writer puts down the bytes as they are and ends a row with the
    line separator, which here is the format's fixed last bytes.
    """
    (rows.select(rows[column].cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", trailer.decode("latin-1")).option("maxRecordsPerFile", 1).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder, one row each: content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
