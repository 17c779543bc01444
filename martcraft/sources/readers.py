"""Reading raw sources with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martcraft.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def check_schema(actual: StructType, expected: StructType, name: str = "source") -> None:
    """Raise :class:`SchemaMismatch` unless names and types match, in any order."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in set(want) & set(have) if have[n] != want[n])
    if missing or extra or wrong:
        details = []
        if missing:
            details.append(f"missing {missing}")
        if extra:
            details.append(f"unexpected {extra}")
        if wrong:
            details.append("wrong types " + ", ".join(
                f"{n}: {have[n].simpleString()} != {want[n].simpleString()}" for n in wrong))
        raise SchemaMismatch(f"{name}: " + "; ".join(details))


def read_source(spark: SparkSession, path: str, schema: StructType,
                name: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan one source with an explicit schema, failing on a mismatch.

    The file's own schema is read from its footers first (no data is read),
    compared with the declared one, and the scan then uses the declared
    schema so column pruning and filter pushdown reach the files.
    """
    reader = spark.read.format(fmt)
    check_schema(reader.load(path).schema, schema, name or path)
    return spark.read.format(fmt).schema(schema).load(path)


def source_path(source_dir: str, name: str) -> str:
    """Path of a named source inside a folder of ``<name>.parquet`` files."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named raw source from ``source_dir`` with its declared schema."""
    return read_source(spark, source_path(source_dir, name), SOURCE_SCHEMAS[name], name)
