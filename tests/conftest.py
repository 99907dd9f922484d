"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB
runner for SQL statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("competitions", "teams", "players", "games", "player_games", "actions", "raw_events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _same(a, b, tol: float) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA or a is pd.NaT
    nb = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA or b is pd.NaT
    if na or nb:
        return na and nb
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], tol: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys, na_position="last").reset_index(drop=True).astype(object)
    w = want.sort_values(keys, na_position="last").reset_index(drop=True).astype(object)
    for col in g.columns:
        for i, (x, y) in enumerate(zip(g[col], w[col])):
            if hasattr(x, "item"):
                x = x.item()
            if hasattr(y, "item"):
                y = y.item()
            if isinstance(x, pd.Timestamp):
                x = x.to_pydatetime()
            if isinstance(y, pd.Timestamp):
                y = y.to_pydatetime()
            assert _same(x, y, tol), f"{col} row {i}: {x!r} != {y!r} (keys {dict(g.loc[i, keys])})"


@pytest.fixture(scope="session")
def compare():
    def check(df, data_dir: str, sql: str, keys: list[str], tol: float = 1e-9):
        got = df.toPandas()
        want = run_sql(data_dir, sql)
        assert_frames_match(got, want, keys, tol)
        return got
    return check
