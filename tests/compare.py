"""Helpers to compare a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "extract_lines",
    "category_rules",
)


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both lists hold the same rows (order-free, floats within tolerance)."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif x != y:
                return f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]
