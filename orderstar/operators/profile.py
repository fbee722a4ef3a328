"""Table profiles and input validation.

Each profile is one aggregation pass per table: the row count and a NULL count for
every column are computed together, then unpivoted into long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaError(ValueError):
    """A table lacks required columns."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"table {table} lacks required columns: {', '.join(missing)}")


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Required column names absent from the frame (no job runs)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, table: str, required: list[str]) -> DataFrame:
    """Return the frame, or raise naming the missing columns."""
    missing = missing_columns(df, required)
    if missing:
        raise SchemaError(table, missing)
    return df


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: (table_name, column_name, null_count, row_count)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(
        f"'{table}' AS table_name", "__rows AS row_count",
        f"stack({len(df.columns)}, {pairs}) AS (column_name, null_count)",
    ).select("table_name", "column_name", "null_count", "row_count")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts per table and column, listing only columns that hold a NULL."""
    parts = [column_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("null_count") > 0).select("table_name", "column_name", "null_count")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row_count, column_count and null_columns (columns holding a NULL)."""
    parts = []
    for name, df in tables.items():
        prof = column_profile(df, name)
        parts.append(prof.groupBy("table_name").agg(
            F.max("row_count").alias("row_count"),
            F.count(F.lit(1)).cast("int").alias("column_count"),
            F.count_if(F.col("null_count") > 0).cast("int").alias("null_columns"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

