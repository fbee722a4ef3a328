"""Forecast of each product's delivered units for the next months, for restocking.

A product's usual units per month are the median of its last two years, each month divided by
the season's share: how much of everything sold in that calendar month compared with an
average one. The forecast is that median times the share of the month to come. A median is not
moved by single bulk orders, which a repetition of last year's figure would expect again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.star import delivered
from orderstar.sources.files import stage_table, write_parquet

MONTHS, HISTORY = 3, 24


def monthly_units(clean_orders: DataFrame) -> DataFrame:
    """``product_id``, ``month`` (its first day) and ``units`` of delivered orders."""
    orders = delivered(clean_orders).dropna(subset=["order_id", "product_id", "order_date", "quantity"])
    return orders.groupBy("product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("units"))


def _each_month(products: DataFrame, first: int, months: int, from_month: str) -> DataFrame:
    """Every product with ``months`` months, the first one so many after ``from_month``."""
    start = F.lit(from_month + "-01").cast("date")
    month = F.explode(F.transform(F.sequence(F.lit(first), F.lit(first + months - 1)), lambda n: F.add_months(start, n)))
    return products.select("product_id", month.alias("month"))


def demand_forecast(units: DataFrame, from_month: str) -> DataFrame:
    """``product_id``, ``year_month`` and forecast ``units`` for the MONTHS months from
    ``from_month`` (yyyy-MM) on, for every product sold before.

    ``units`` comes from ``monthly_units``; what it holds from ``from_month`` on has no
    influence. Months without sales count as 0, and no forecast is negative.
    """
    known = stage_table(units.where(F.col("month") < F.lit(from_month + "-01").cast("date")), "known-units")
    products = known.select("product_id").distinct()
    history = _each_month(products, -HISTORY, HISTORY, from_month).join(known, ["product_id", "month"], "left").fillna(0, ["units"])

    sold = history.groupBy(F.month("month").alias("season")).agg(F.greatest(F.sum("units"), F.lit(0)).alias("units"))
    sold = dict(map(tuple, sold.collect()))  # twelve at most
    average = sum(sold.values()) / 12 or 1
    share = F.element_at(F.array(*(F.lit(sold.get(season, 0) / average) for season in range(1, 13))), F.month("month"))

    usual = history.groupBy("product_id").agg(F.median(F.when(share > 0, F.col("units") / share).otherwise(0)).alias("usual"))
    return _each_month(products, 0, MONTHS, from_month).join(usual, "product_id").select(
        "product_id", F.date_format("month", "yyyy-MM").alias("year_month"), F.greatest(F.col("usual") * share, F.lit(0.0)).alias("units"))


def forecast_errors(forecast: DataFrame, units: DataFrame) -> DataFrame:
    """One row: ``forecast_error`` and ``last_year_error``, the absolute differences from the
    units sold, summed over all rows of ``forecast``; the second for repeating the units of the
    same month a year earlier."""
    month = F.to_date(F.concat("year_month", F.lit("-01")))
    actual = units.select("product_id", "month", F.col("units").alias("actual"))
    last_year = units.select("product_id", F.add_months("month", 12).alias("month"), F.col("units").alias("last_year"))
    rows = forecast.withColumn("month", month).join(actual, ["product_id", "month"], "left").join(last_year, ["product_id", "month"], "left").fillna(0, ["actual", "last_year"])
    return rows.agg(F.sum(F.abs(F.col("units") - F.col("actual"))).alias("forecast_error"),
                    F.sum(F.abs(F.col("last_year") - F.col("actual"))).cast("double").alias("last_year_error"))


def store_forecast(clean_orders: DataFrame, path: str, from_month: str | None = None) -> DataFrame:
    """Store a forecast under ``path/from_month=...``, replacing an earlier one for the month,
    with its errors beside it once all its months are known. Returns it as stored.

    ``from_month`` defaults to the last MONTHS months with orders, so that the forecast can be
    compared with what happened.
    """
    units = stage_table(monthly_units(clean_orders), "monthly-units")
    latest = units.agg(F.max("month")).first()[0]
    if from_month is None:
        last = clean_orders.agg(F.date_format(F.add_months(F.max("order_date"), 1 - MONTHS), "yyyy-MM")).first()[0]
        from_month = last or "1970-01"
    target = f"{path}/from_month={from_month}"
    write_parquet(demand_forecast(units, from_month), f"{target}/forecast")
    stored = clean_orders.sparkSession.read.parquet(f"{target}/forecast").select("product_id", "year_month", "units")
    end = stored.agg(F.max("year_month")).first()[0]
    if latest and end and latest.strftime("%Y-%m") >= end:
        write_parquet(forecast_errors(stored, units), f"{target}/errors")
    return stored
