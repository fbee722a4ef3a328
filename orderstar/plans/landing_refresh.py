"""A refresh that starts from dropped CSV files and sets unusable ones aside."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.cleaning import dedup_customers, dedup_orders, drop_invalid_price
from orderstar.plans import pipeline
from orderstar.schemas import CUSTOMER_TYPES, ORDER_TYPES, PRODUCT_TYPES, REQUIRED_COLUMNS
from orderstar.sources import files, landing

TYPES = {"customers": CUSTOMER_TYPES, "products": PRODUCT_TYPES, "orders": ORDER_TYPES}
KEEP = {"customers": dedup_customers, "products": drop_invalid_price, "orders": dedup_orders}


def judge_files(lines: DataFrame) -> DataFrame:
    """``file_name``, ``kind``, ``rejected``, ``missing_columns`` and ``records`` of each
    file. A file is rejected if its kind is unknown, if it has no header, or if the header
    lacks a required column."""
    per_file = lines.groupBy("file_name").agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("line"),
                                              F.count_if(F.col("line_no") > 1).alias("records"))
    kind = landing.file_kind()
    header = F.coalesce(F.split("line", ",", -1), F.array().cast("array<string>"))
    required = F.create_map(*(x for k, names in REQUIRED_COLUMNS.items() for x in (F.lit(k), F.array(*map(F.lit, names)))))
    missing = F.array_except(F.try_element_at(required, kind), header)
    return per_file.select("file_name", kind.alias("kind"), F.coalesce(F.size(missing) != 0, F.lit(True)).alias("rejected"),
                           missing.alias("missing_columns"), "records")


def _raw_records(lines: DataFrame, kind: str) -> DataFrame:
    """The records of all usable files of a kind with their place as load order: by file
    name, then line."""
    rows = landing.parse_records(lines, kind, list(TYPES[kind]), TYPES[kind])
    if kind == "orders":
        return rows.withColumns({"batch_file": F.col("file_name"), "ingested_at": F.lit(None).cast("timestamp_ntz")})
    return rows.withColumn("line_no", F.struct("file_name", "line_no"))


def landing_refresh(lines: DataFrame, out_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean tables, star and reports from the lines of dropped files (``file_name``,
    ``line_no``, ``line``).

    Returns ``file_name``, ``kind``, ``rejected``, ``records`` and ``kept`` (records present
    in the clean tables) per file. Lines of rejected files are stored under ``rejected``
    with the names of the missing columns, NULL for an unknown kind.
    """
    spark = lines.sparkSession
    files.write_parquet(judge_files(lines), f"{out_dir}/files")
    judged = spark.read.parquet(f"{out_dir}/files")
    refused = judged.where("rejected").select("file_name", "missing_columns")
    files.write_parquet(lines.join(refused, "file_name"), f"{out_dir}/rejected")

    kept = {kind: files.stage_table(KEEP[kind](_raw_records(lines, kind)), f"landed-{kind}") for kind in pipeline.KINDS}
    stored, _ = pipeline.refresh_star(kept, out_dir, as_of)
    pipeline.report_export(stored, f"{out_dir}/reports", fail_on_error=True)

    counts = [rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept")) for rows in kept.values()]
    counts = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return judged.join(counts, "file_name", "left").select(
        "file_name", "kind", "rejected", "records", F.coalesce("kept", F.lit(0)).alias("kept"))
