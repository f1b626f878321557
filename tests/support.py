"""Helpers shared by the tests: DuckDB views and row-set comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("points", "matches", "players", "landing_lines", "tiebreaks", "rankings")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(con, sql: str) -> pd.DataFrame:
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def normalised_rows(frame: pd.DataFrame, columns) -> list[tuple]:
    rows = []
    for record in frame[list(columns)].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in record))
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    collected = [tuple(_norm(v) for v in row) for row in df.select(*columns).collect()]
    return sorted(collected, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, columns=None, rel=1e-9):
    columns = list(columns or spark_df.columns)
    got = spark_rows(spark_df, columns)
    want = normalised_rows(duck_df, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for name, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{name}: {a} vs {b} in {g} / {w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{name}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{name}: {a!r} vs {b!r} in {g} / {w}"
