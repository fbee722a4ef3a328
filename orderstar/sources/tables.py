"""Reading the raw input tables.

Raw inputs are Parquet tables named ``customers``, ``products``, ``order_feed`` (order
rows with their load columns) and ``landing_files`` (text lines of dropped CSV files),
one per folder entry ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.profile import require_columns
from orderstar.schemas import CUSTOMER_TYPES, ORDER_TYPES, PRODUCT_TYPES, RAW_TABLES, REQUIRED_COLUMNS
from orderstar.sources import files


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(base, name))


def read_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three raw inputs keyed by kind: customers, products, orders."""
    return {kind: read_table(spark, base, table) for kind, table in RAW_TABLES.items()}


def read_checked(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three raw inputs like ``read_raw``. Each is checked for its required columns before
    the next one is opened; the first that lacks any raises ``SchemaError``."""
    return {kind: require_columns(read_table(spark, base, table), table, REQUIRED_COLUMNS[kind]) for kind, table in RAW_TABLES.items()}


# File name patterns of the three raw CSV inputs within a folder.
CSV_PATTERNS = {"customers": "customers*.csv", "products": "products*.csv", "orders": "orders*.csv"}


def read_raw_csv(spark: SparkSession, folder: str, patterns: dict[str, str] | None = None,
                 multi_line: bool = True) -> dict[str, DataFrame]:
    """The three raw inputs from CSV files with headers, keyed by kind.

    Columns bind by header name and are validated before typing: a missing file raises
    ``FileNotFoundError`` and a missing required column raises ``SchemaError``. Known
    optional columns absent from the files become typed NULLs; missing-value tokens
    (``NA``, ``null`` ...) and text that is no number in a number's place become NULL.

    Rows keep their order: by file name, then as they stand in the file. Orders take the file
    name as ``batch_file`` and the file's modification time as ``ingested_at``. A record may
    span lines, so each file is read whole by one task; ``multi_line=False``, for files in
    which none does, splits large files.
    """
    types = {"customers": CUSTOMER_TYPES, "products": PRODUCT_TYPES, "orders": ORDER_TYPES}
    patterns = patterns or CSV_PATTERNS
    out = {}
    for kind in ["customers", "products", "orders"]:
        path = f"{folder.rstrip('/')}/{patterns[kind]}"
        try:
            text = files.read_csv_strings(spark, path, multi_line)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise FileNotFoundError(f"{folder} holds no {kind} files ({patterns[kind]})") from exc
            raise
        require_columns(text, RAW_TABLES[kind], REQUIRED_COLUMNS[kind])
        meta = text.select("*", F.col("_metadata.file_name").alias("__file"),
                           F.col("_metadata.file_modification_time").alias("__mtime"),
                           F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")).alias("__row"))
        typed = files.typed_by_name(meta, types[kind])
        if kind == "orders":
            typed = typed.withColumns({
                "batch_file": F.col("__file"),
                "line_no": F.col("__row"),
                "ingested_at": F.col("__mtime").cast("timestamp_ntz"),
            })
        else:
            typed = typed.withColumn("line_no", F.col("__row"))
        out[kind] = typed.drop("__file", "__mtime", "__row")
    return out
