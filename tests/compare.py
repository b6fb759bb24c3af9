"""Helpers that compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

VIEW_TABLES = (
    "readings",
    "devices",
    "sites",
    "source_files",
    "csv_lines",
    "calibrations",
    "run_settings",
    "plot_requests",
)


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in VIEW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    def key(r):
        return tuple(
            (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x if x is not None else 0) for x in r
        )

    return sorted(rows, key=key)


def assert_same(spark_df, sql: str, folder: str, rel_tol: float = 1e-9) -> None:
    """Spark DataFrame and reference SQL give the same rows (any order)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = normalized_rows(got, cols)
    w = normalized_rows(want, cols)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    bad = []
    for a, b in zip(g, w):
        if a != b and not _close(a, b, rel_tol):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(a: tuple, b: tuple, rel_tol: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
