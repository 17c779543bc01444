"""Shared fixtures: a local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from martcraft.session import build_session, checkpoint_dir

SOURCE_TABLES = ("shop_sales", "shop_products", "shop_customers", "competitor_quotes",
                 "br_states")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", conf={
        "spark.sql.shuffle.partitions": "8", "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool) or v is None:
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v), None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("o", v)


def _same(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        if a[2] is not None and b[2] is not None:
            return a[2] == b[2]
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def compare_rows(spark_rows, spark_cols, duck_cols, duck_result, ordered: bool = False,
                 show: int = 5) -> list[str]:
    """Differences between two results as multisets (or in order), as readable lines."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_result]
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n   sql {rb}")
            if len(problems) >= show:
                break
    return problems


@pytest.fixture(scope="session")
def against_sql():
    """Compare a Spark DataFrame with SQL stating the expected result over the same source folder."""

    def check(df, sql: str, source_dir: str, ordered: bool = False):
        cols, rows = duck_rows(source_dir, sql)
        problems = compare_rows(df.collect(), df.columns, cols, rows, ordered)
        assert not problems, "\n".join(problems)

    return check
