"""What was known when: status periods of orders, orders open at a purchase and restated
monthly revenue.

The order feed holds a new row whenever an order changes. All results follow the rows in load
order; repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.functions.text import normalize_title
from orderstar.operators.star import DELIVERED
from orderstar.schemas import LOAD_ORDER
from orderstar.sources.files import stage_table


def _status_changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose status differs from that of the row before with the same keys."""
    before = F.lag(F.struct("status")).over(Window.partitionBy(*keys).orderBy(*LOAD_ORDER))
    return rows.withColumn("before", before).where(~F.col("before").eqNullSafe(F.struct("status"))).drop("before")


def order_status_history(feed: DataFrame) -> DataFrame:
    """One row per order and period of equal status, NULL being a status of its own:
    ``period_no`` from 1, ``valid_from`` and ``valid_to`` (exclusive, NULL for the last).

    Unchanged rows are dropped within each day first, so an order with very many rows is
    spread over tasks.
    """
    rows = feed.where(F.col("order_id").isNotNull()).select("order_id", normalize_title("status").alias("status"), *LOAD_ORDER)
    changes = _status_changes(rows.withColumn("day", F.to_date("ingested_at")), "order_id", "day")
    changes = _status_changes(changes, "order_id")
    periods = Window.partitionBy("order_id").orderBy(*LOAD_ORDER)
    return changes.select("order_id", F.row_number().over(periods).alias("period_no"), "status", F.col("ingested_at").alias("valid_from"),
                          F.lead("ingested_at").over(periods).alias("valid_to"))


OPEN_STATUSES = ["Pending", "Shipped"]


def open_orders_at_purchase(feed: DataFrame) -> DataFrame:
    """``order_id``, ``customer_id``, ``purchased_at``, ``open_orders`` and ``open_revenue``:
    how many other orders the customer had open when placing each order, and their revenue.

    Customer, revenue and moment of purchase are those of an order's first row; orders without
    customer are left out. An order opens and closes with its status periods. Running totals
    of these events give the open orders at every moment, first within each day of a customer,
    then over the days before, so an account with very many orders is spread over tasks.
    """
    first = feed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(F.struct(*LOAD_ORDER, "customer_id", "revenue")).alias("row"))
    first = first.select("order_id", "row.customer_id", F.col("row.ingested_at").alias("purchased_at"), F.coalesce(to_cents("row.revenue"), F.lit(0)).alias("cents"))
    # Periods without duration were over in the moment they began.
    periods = order_status_history(feed).where("valid_to IS NULL OR valid_from < valid_to")
    periods = periods.join(first.where("customer_id IS NOT NULL"), "order_id").withColumn("is_open", F.coalesce(F.col("status").isin(OPEN_STATUSES), F.lit(False)))

    event = lambda at, n, order_id, own: F.struct(F.col(at).alias("at"), (n * F.col("is_open").cast("int")).alias("n"), order_id.alias("order_id"), own.alias("own"))
    nothing, no_id = F.lit(0), F.lit(None).cast("string")
    bought = F.when(F.col("valid_from") == F.col("purchased_at"), F.col("order_id"))
    events = stage_table(periods.select("customer_id", "cents", F.inline(F.array(
        event("valid_from", 1, bought, F.col("is_open").cast("int")), event("valid_to", -1, no_id, nothing)))).where("at IS NOT NULL"), "order-events")
    events = events.withColumns({"day": F.to_date("at"), "change": F.col("n") * F.col("cents")})
    so_far = Window.partitionBy("customer_id", "day").orderBy("at")
    days_before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("customer_id", "day").agg(F.sum("n").alias("n"), F.sum("change").alias("change")).select(
        "customer_id", "day", *(F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"{c}_before") for c in ("n", "change")))
    totals = events.withColumns({c: F.sum(c).over(so_far) for c in ("n", "change")}).where("order_id IS NOT NULL").join(days, ["customer_id", "day"])
    return totals.select(
        "order_id", "customer_id", F.col("at").alias("purchased_at"), (F.col("n") + F.col("n_before") - F.col("own")).alias("open_orders"),
        cents_to_amount(F.col("change") + F.col("change_before") - F.col("own") * F.col("cents")).alias("open_revenue"))


def revenue_restatement(feed: DataFrame) -> DataFrame:
    """Delivered orders and revenue of each ``year_month`` as known at the end of each
    ``known_month`` in which rows arrived.

    Each order's newest version of an arrival month adds its figures to that month and takes
    back those of the version before. Running totals of these changes give every month's
    state, so no order is repeated for the months in which it stays the same.
    """
    rows = feed.where(F.col("order_id").isNotNull()).withColumn("known_month", F.date_format("ingested_at", "yyyy-MM"))
    # As many values as the feed has calendar months.
    months = sorted(r[0] for r in rows.select("known_month").distinct().collect())
    newest = rows.groupBy("order_id", "known_month").agg(F.max(F.struct(*LOAD_ORDER, "status", "order_date", "revenue")).alias("row"))
    facts = F.when(normalize_title("row.status") == DELIVERED, F.struct(
        F.date_format(parse_date("row.order_date"), "yyyy-MM").alias("year_month"), to_cents("row.revenue").alias("cents")))
    versions = newest.select("order_id", "known_month", facts.alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month"))
    change = lambda sign, facts: F.struct(F.lit(sign).alias("sign"), facts.alias("facts"))
    changes = versions.withColumn("before", before).select("known_month", F.inline(F.array(change(1, F.col("now")), change(-1, F.col("before")))))
    changes = changes.where(F.col("facts.year_month").isNotNull()).groupBy("known_month", F.col("facts.year_month").alias("year_month")).agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("facts.cents")).alias("cents"),
        F.sum(F.when(F.col("facts.cents").isNotNull(), F.col("sign"))).alias("priced"))

    of_month = Window.partitionBy("year_month").orderBy("known_month")
    state = changes.select("year_month", "known_month", F.lead("known_month").over(of_month).alias("until"),
                           *(F.coalesce(F.sum(c).over(of_month), F.lit(0)).alias(c) for c in ("orders", "cents", "priced")))
    lasting = F.filter(F.array(*map(F.lit, months)).cast("array<string>"),
                       lambda m: (m >= F.col("known_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return state.where("orders > 0").select("year_month", F.explode(lasting).alias("known_month"), "orders",
                                            F.when(F.col("priced") > 0, cents_to_amount("cents")).alias("revenue"))
