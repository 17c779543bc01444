"""Writing tables: full replacement that never exposes a half-written or failed table.

Every write goes to a fresh folder ``<root>/<table>/<run id>``.  The name that
readers use is a view of one such folder; once the write job has committed, a
single catalog update points it at the new folder, with its new columns and
comments.  A write that fails -- for instance because a fail-rule guard raised
-- leaves the name as it was, and its own partial folder is removed.  Readers
therefore see the old table or the new one, never a mix and never nothing.
Earlier run folders are kept for the operator to expire, as with any
versioned table format.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martcraft.plans.contracts import TableContract, with_comments

# Rows looked at to lay out a table by several columns, and the ranges each column is cut into.
LAYOUT_SAMPLE = 10_000
RANGE_BITS = 6


def new_run_id() -> str:
    """A sortable, unique id for one job run."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _range_number(df: DataFrame, column: str, seen: list) -> Column:
    """Which of up to ``2 ** RANGE_BITS`` ranges of the column a row lies in; NULL lies in the first."""
    ranges, values = 1 << RANGE_BITS, sorted(v for v in seen if v is not None)
    distinct = sorted(set(values))
    cuts = distinct if len(distinct) < ranges else sorted({values[i * len(values) // ranges] for i in range(1, ranges)})
    passed = F.lit(0)
    for cut in cuts:
        passed += F.coalesce((F.col(column) >= F.lit(cut)).cast("int"), F.lit(0))
    return F.floor(passed * ranges / (len(cuts) + 1)).cast("int")


def z_order(df: DataFrame, columns: Sequence[str]) -> Column:
    """The place of each row on a curve that keeps rows close which are close in every column.

    Each column is cut into ranges of about equal size, found in a small
    sample (the rows with the least hashes, so the same rows give the same
    layout), and the bits of the range numbers are interleaved.
    """
    sample = df.select(*columns).orderBy(F.xxhash64(*df.columns)).limit(LAYOUT_SAMPLE).collect()
    numbers = [_range_number(df, c, [r[c] for r in sample]) for c in columns]
    place = F.lit(0).cast("long")
    for bit in reversed(range(RANGE_BITS)):
        for number in numbers:
            place = place * 2 + F.shiftright(number, bit).bitwiseAND(F.lit(1))
    return place


def cluster(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lay rows out by ``columns``: range-partitioned and sorted, so each file covers a
    narrow range of them and Parquet min/max statistics let filters skip files.

    With several columns the rows follow a :func:`z_order` curve, so a filter on
    any one of them skips files.  A hash of the whole row is the last range key,
    so a value shared by many rows (one busy day, one segment) is split over
    several tasks and files instead of being written by one.
    """
    if not columns:
        return df
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    place = F.col(columns[0]) if len(columns) == 1 else z_order(df, columns)
    return (df.withColumns({"_place": place, "_spread": spread})
            .repartitionByRange("_place", "_spread")
            .sortWithinPartitions("_place", *columns)
            .drop("_place", "_spread"))


@dataclass
class WriteResult:
    table: str
    rows: int
    location: str


class TableStore:
    """Versioned parquet tables of one database under one root folder."""

    def __init__(self, spark: SparkSession, root: str, database: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.run_id = run_id or new_run_id()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def location(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}/{self.run_id}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.table(self.qualified(name))

    def _remove_own_folder(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            fs.delete(hpath, True)

    def source_of(self, name: str) -> str | None:
        """The source folder that table ``name`` was last published from; None if there is none."""
        if not self.exists(name):
            return None
        properties = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return properties.get("source") or None

    def replace(self, name: str, df: DataFrame, contract: TableContract | None = None,
                source: str | None = None) -> WriteResult:
        """Replace table ``name`` in full with ``df`` and return its row count.

        The count is observed during the write itself (no second pass), and
        must be found in the folder: executors that do not share it write their
        files elsewhere.  ``source`` notes the folder that the rows come from.
        """
        options = {}
        if contract is not None:
            df = cluster(with_comments(df, contract), contract.cluster_by)
            for column in contract.looked_up_by:
                options[f"parquet.bloom.filter.enabled#{column}"] = "true"
                options["parquet.bloom.filter.adaptive.enabled"] = "true"
        path = self.location(name)
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        try:
            observed.write.mode("errorifexists").options(**options).parquet(path)
            rows = int(observation.get["rows"])
            found = self.spark.read.schema(df.schema).parquet(path).count()
            if found != rows:
                raise RuntimeError(f"{found} of {rows} rows of {name} are in {path}; every executor must share this folder")
        except Exception:
            self._remove_own_folder(path)
            raise
        self._point(name, path, {"comment": contract.comment if contract else "", "source": source or ""})
        return WriteResult(name, rows, path)

    def _point(self, name: str, path: str, properties: dict[str, str]) -> None:
        """Let the name stand for the files in ``path``: one catalog update changes columns and files together."""
        view, query = self.qualified(name), f"SELECT * FROM parquet.`{path}`"
        if self.exists(name):
            # Until the new source is noted, the table counts as published from nowhere.
            self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ('source' = '')")
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            self.spark.sql(f"CREATE VIEW {view} AS {query}")
        texts = ", ".join("'{}' = '{}'".format(k, v.replace("\\", "\\\\").replace("'", "\\'")) for k, v in properties.items())
        self.spark.sql(f"ALTER VIEW {view} SET TBLPROPERTIES ({texts})")
