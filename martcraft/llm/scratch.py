"""Intermediate tables of one job, kept in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martcraft.session import checkpoint_dir


class Scratch:
    """A fresh folder for the tables that one job writes between its steps.

    A saved table cuts lineage: a lost executor rereads files instead of
    recomputing, and every later read sees the same rows.  The folder lies
    under ``spark.checkpoint.dir``, which all executors share.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
        self._tables = 0

    def path(self, name: str) -> str:
        """A path in the folder that nothing has used yet."""
        self._tables += 1
        return f"{self.root}/{self._tables:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
