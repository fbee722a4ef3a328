"""Cross-checks between the reports and the fact table before publication.

Each check compares a figure from the fact or the headline report with the total of
another report. Money checks allow 0.01 per summed row (each report row is rounded to
the cent); count checks must agree exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import reports


class ReconciliationError(RuntimeError):
    """A report disagrees with the fact table or with another report."""


def _sum_and_rows(df: DataFrame, column: str) -> tuple[float, int]:
    row = df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("s"), F.count(F.lit(1)).alias("n")).first()
    return float(row["s"]), int(row["n"])


def report_reconciliation(fact: DataFrame, dim_customers_df: DataFrame, dim_products_df: DataFrame,
                          exported: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per check: (check_name, expected, actual, ok). Reports already exported are
    checked as they were written; otherwise they are computed."""
    spark = fact.sparkSession

    def report(name: str) -> DataFrame:
        return exported[name] if exported else reports.REPORTS[name](fact, dim_customers_df, dim_products_df)

    kpis = report("01_total_kpis").first()
    total_revenue = float(kpis["total_revenue"] or 0.0)
    total_units = float(kpis["total_units"] or 0)
    fact_orders = float(fact.agg(F.count("order_id")).first()[0])

    status_orders, _ = _sum_and_rows(report("07_status_breakdown"), "orders")
    category = report("05_category_analysis")
    checks = [("status_orders", fact_orders, status_orders, 0)]
    for name, df in [("monthly_revenue", report("02_monthly_revenue")),
                     ("category_revenue", category),
                     ("quarterly_revenue", report("06_quarterly_growth")),
                     ("channel_revenue", report("08_channel_performance"))]:
        col = "quarterly_revenue" if name == "quarterly_revenue" else "revenue"
        actual, n = _sum_and_rows(df, col)
        checks.append((name, total_revenue, actual, 0.01 * n))
    units, _ = _sum_and_rows(category, "units")
    checks.append(("category_units", total_units, units, 0))
    # Counts have no tolerance; sums of money also round in the last digits of a double.
    rows = [(name, exp, act, exp == act if tol == 0 else abs(exp - act) <= tol + 1e-9 * max(1.0, abs(exp)))
            for name, exp, act, tol in checks]
    return spark.createDataFrame(rows, "check_name string, expected double, actual double, ok boolean")


def assert_reconciled(checks: DataFrame) -> DataFrame:
    """Raise when any check failed; otherwise return the checks."""
    bad = [r["check_name"] for r in checks.where(~F.col("ok")).collect()]
    if bad:
        raise ReconciliationError(f"reports disagree: {', '.join(bad)}")
    return checks
