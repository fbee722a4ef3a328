"""The daily refresh with a record of its findings and guarded publication.

Under the output folder, ``records/run_date=...`` holds the record of each run date and
``publications`` one folder per published set of reports. A set counts once its last part
is written, so readers see the ten reports change together or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import resolve_as_of
from orderstar.operators.cleaning import cleaning_audit
from orderstar.operators.profile import null_profile
from orderstar.plans import pipeline
from orderstar.plans.reconciliation import assert_reconciled, report_reconciliation
from orderstar.schemas import RAW_TABLES
from orderstar.sources import files

RECORD = "stage string, subject string, metric string, value double"


def published_reports(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the reports now published, None before the first publication."""
    folder = f"{out_dir}/publications"
    done = [name for name in files.list_subfolders(spark, folder) if files.is_committed(spark, f"{folder}/{name}/complete")]
    return f"{folder}/{done[-1]}" if done else None


def _publish(stored: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write all reports to a new folder, then mark it as complete."""
    spark = stored["fact_orders"].sparkSession
    begun = files.list_subfolders(spark, f"{out_dir}/publications")
    target = f"{out_dir}/publications/{int(begun[-1]) + 1 if begun else 1:08d}"
    exported = pipeline.report_export(stored, target, fail_on_error=True)
    files.write_parquet(exported, f"{target}/complete")
    return exported


def audited_refresh(raw: dict[str, DataFrame], out_dir: str, as_of: dt.date | str | None = None,
                    check=report_reconciliation) -> DataFrame:
    """Refresh clean tables and star, and publish the ten reports if all checks agree.

    Returns the run's record (``stage``, ``subject``, ``metric``, ``value``): NULL counts of
    the raw tables, cleaning counts, checks and row counts of the reports. It is stored for
    the run date, replacing that date's earlier one, also when a check fails; the run then
    raises and the published reports stay as they were.
    """
    run_date = resolve_as_of(as_of)
    spark = raw["customers"].sparkSession
    pipeline.validate(raw)
    nulls = null_profile({RAW_TABLES[kind]: raw[kind] for kind in pipeline.KINDS})
    cleaned = pipeline.clean_all(raw)
    audit = cleaning_audit(raw["customers"], raw["products"], raw["orders"], cleaned.kept_orders, cleaned.fences)
    record = [("ingest", *row) for row in nulls.collect()] + [("clean", *row) for row in audit.collect()]

    stored, _ = pipeline.refresh_star(raw, out_dir, run_date, cleaned)
    checks = check(stored["fact_orders"], stored["dim_customers"], stored["dim_products"])
    record += [("check", row["check_name"], "ok", row["ok"]) for row in checks.collect()]
    path = f"{out_dir}/records/run_date={run_date.isoformat()}"

    def store() -> None:
        rows = [(*row[:3], None if row[3] is None else float(row[3])) for row in record]
        files.write_parquet(spark.createDataFrame(rows, RECORD).coalesce(1), path)

    store()
    assert_reconciled(checks)
    record += [("publish", row["report"], "row_count", row["row_count"]) for row in _publish(stored, out_dir).collect()]
    store()
    return spark.read.schema(RECORD).parquet(path)
