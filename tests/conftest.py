"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eddy-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("eddy-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


class Approx(float):
    """A float that equals any float within a small relative or absolute
    distance, so that results summed in a different order still compare
    equal."""

    def __eq__(self, other):
        if isinstance(other, float):
            if math.isnan(self) and math.isnan(other):
                return True
            return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)
        return NotImplemented

    def __ne__(self, other):
        eq = self.__eq__(other)
        return eq if eq is NotImplemented else not eq

    __hash__ = float.__hash__


def _norm(v):
    if isinstance(v, float):
        return Approx(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) and not math.isnan(v) else v for v in row))


def rows_of(df, columns=None):
    """Rows of a Spark DataFrame as a sorted list of normalised tuples."""
    cols = columns or df.columns
    out = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=_sort_key)


def duck_rows(sql: str, base: str, columns: list[str]):
    """Run ``sql`` in DuckDB with every table of ``base`` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{f}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    out = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    con.close()
    return sorted(out, key=_sort_key)
