"""Erasing inactive customers from all that a refresh stores.

The ids go to a list beside the stored tables first. Every refresh into that folder applies
the list, so the clean tables, the star and the reports are replaced by ones without the
data, and raw files that still hold it do not bring it back. A run that stops midway is
finished by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import cleaning, erasure
from orderstar.plans import pipeline


def erase_inactive_customers(raw: dict[str, DataFrame], out_dir: str, as_of: dt.date | None = None, keep_days: int = 365,
                             run_date: dt.date | str | None = None) -> DataFrame:
    """Erase customers without activity in the ``keep_days`` days before ``as_of`` (by default
    the latest order date) and refresh everything under ``out_dir`` for ``run_date``.

    Returns the clean customers as stored, with ``erased``. Customers erased by an earlier run
    stay erased. No order is removed, so counts and revenue stay as they were. Intermediate
    tables in the shared working folder and report sets published by the audited refresh
    before are not touched; let them expire.
    """
    spark = raw["customers"].sparkSession
    pipeline.validate(raw)
    as_of = as_of or erasure.latest_order_date(raw["orders"])
    customers = cleaning.clean_customers(raw["customers"], impute_age=False)
    found = erasure.inactive_customers(customers, raw["orders"], as_of, keep_days)
    earlier = pipeline.erased_customers(spark, out_dir)
    if earlier is not None:
        found = found.join(earlier, "customer_id", "left_anti")
    found.withColumn("erased_on", F.lit(as_of).cast("date")).write.mode("append").parquet(f"{out_dir}/{pipeline.ERASED}")

    pipeline.run_full_refresh(raw, out_dir, run_date)
    stored = spark.read.parquet(f"{out_dir}/staging/{pipeline.CLEAN_NAMES['customers']}")
    return erasure.erase_customers(stored, pipeline.erased_customers(spark, out_dir))
