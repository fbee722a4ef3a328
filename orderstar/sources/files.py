"""CSV and Parquet files: reading raw CSV inputs by header, writing CSV copies and
reports, and small file-system helpers.

Writes go through Spark's commit protocol: a folder is complete once its ``_SUCCESS``
marker exists. Row counts of a write come from an ``Observation`` on the written
DataFrame, so counting costs no second job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar.session import fresh_work_path
from orderstar.sources.landing import missing_to_null, typed

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',          # an inner quote is written doubled
    "nullValue": "",         # NULL is an empty field
    "emptyValue": '""',      # an empty text is a quoted empty field
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
    # Spark trims values on write by default; keep them exactly as they are.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    # An unquoted empty field is NULL and a quoted one ("") is the empty text; a NUL
    # character as the NULL marker keeps Spark from folding the two together.
    "nullValue": "\u0000",
}

_OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _jvm_path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the direct subfolders of ``folder`` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header, replacing earlier contents; returns rows written.

    ``single_file`` gathers the rows into one file; use it only for results of bounded
    size such as reports.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet, replacing earlier contents; returns rows written."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        with _partitions_kept_open(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])


@contextmanager
def _partitions_kept_open(spark: SparkSession) -> Iterator[None]:
    """While this lasts, a task writes to the files of up to 100 partitions at once. Otherwise
    Spark sorts all rows of a task by partition first, and spills them if they are many."""
    if int(spark.conf.get(_OPEN_WRITERS, "0")) > 0:
        yield
        return
    spark.conf.set(_OPEN_WRITERS, "100")
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_WRITERS)


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, every column as text, columns bound by name."""
    return spark.read.options(**CSV_READ_OPTIONS).options(inferSchema=False, multiLine=multi_line).csv(path)


def typed_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Map missing-value tokens to NULL and type each known column by name, as landing files
    are; a known column absent from the file becomes a typed NULL. Unknown columns pass through."""
    cols = []
    for name, dtype in types.items():
        if name in df.columns:
            cols.append(typed(missing_to_null(F.col(name)), dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    extra = [F.col(c) for c in df.columns if c not in types]
    return df.select(*cols, *extra)


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """A raw input table from CSV files: text read by header, then typed by name."""
    return typed_by_name(read_csv_strings(spark, path), types)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared working folder
    and return it read back. Later jobs read the stored rows instead of recomputing
    them, and the lineage is cut there, so a lost executor costs a re-read, not a rerun
    of the upstream shuffle."""
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
