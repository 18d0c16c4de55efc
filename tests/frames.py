"""Helpers for tests: Spark session, DuckDB views and result comparison."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per Parquet table."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (list, tuple)):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row: tuple, digits: int) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, digits)
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return tuple(out)


def canonical(frame: pd.DataFrame, digits: int = 3) -> list[tuple]:
    """Rows as tuples in a stable order (floats rounded only for sorting)."""
    frame = frame.astype(object).where(frame.notna(), None)
    rows = [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: _sort_key(r, digits))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(a: list[tuple], b: list[tuple], tol: float = 1e-6) -> bool:
    """True when both canonical row lists hold the same rows, floats within tol."""
    return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))


def spark_rows(df, digits: int = 3) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), canonical(pdf, digits)


def duck_rows(con, sql: str, digits: int = 3) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).fetchdf()
    return list(pdf.columns), canonical(pdf, digits)


def mismatch(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only left {only_a}; only right {only_b}"
