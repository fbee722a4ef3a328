"""Comparison of Spark results with reference SQL that DuckDB runs over the same tables."""

import math
import os

import duckdb

RAW_TABLES = ["customers", "products", "order_feed", "landing_files", "events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal", "int"):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0)
                 for x in row)


def rows_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if x is not y and not (x is None and y is None):
                return False
            continue
        if isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                return False
        elif _norm(x) != _norm(y):
            return False
    return True


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False):
    """Compare two row lists as multisets (or sequences), floats with a tolerance."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert rows_equal(x, y), f"row {i} differs:\n spark {x}\n duck  {y}"


def check_against_sql(df, sql: str, folder: str, ordered: bool = False):
    """Run ``sql`` in DuckDB over ``folder`` and compare with the Spark DataFrame."""
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert names == df.columns, f"columns differ: {df.columns} vs {names}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, ordered=ordered)
