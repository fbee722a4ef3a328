"""Orders, prices, buyers and visits over time, with results worked out by hand. All rows are made
up for the tests."""

import datetime as dt

from orderstar import queries
from orderstar.operators import anomalies, buyers, forecast, history, prices, sessions
from orderstar.plans.incremental import FEED_SCHEMA
from orderstar.streaming import daily_revenue, orders as orders_stream

AT = lambda day, hour=0, minute=0: dt.datetime(2024, 5, day, hour, minute)
DATE = lambda day: dt.date(2024, 5, day)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def feed(spark, *orders):
    """Order rows from (order id, customer, arrival, status, revenue, order date), one line each."""
    return spark.createDataFrame([(o, c, "P1", day, 1, 0.0, revenue, None, status, None, None, "f1", n, at)
                                  for n, (o, c, at, status, revenue, day) in enumerate(orders)], FEED_SCHEMA)


def test_open_orders_at_purchase(spark):
    day = "2024-05-01"
    orders = feed(
        spark, ("O1", "C1", AT(1), "Pending", 10.0, day), ("O2", "C1", AT(2), " shipped", None, day), ("O3", "C2", AT(2), "Pending", 99.0, day),
        ("O1", "C1", AT(3, 5), "Delivered", 10.0, day), ("O4", "C1", AT(3, 5), "Delivered", 5.0, day),   # O1 is delivered at that moment
        ("O5", "C1", AT(4), "Pending", 1.25, day), ("O6", "C1", AT(4), "Pending", 2.5, day),             # at the same moment
        ("O7", None, AT(4), "Pending", 1.0, day), (None, "C1", AT(4), "Pending", 1.0, day), ("O2", "C9", AT(5), None, 7.0, day),
        ("O8", "C1", AT(6), "Pending", 1.0, day))
    found = [(o, c, n, revenue) for o, c, _, n, revenue in rows(history.open_orders_at_purchase(orders.unionByName(orders)))]
    assert found == [("O1", "C1", 0, 0.0), ("O2", "C1", 1, 10.0), ("O3", "C2", 0, 0.0), ("O4", "C1", 1, 0.0),
                     ("O5", "C1", 2, 2.5), ("O6", "C1", 2, 1.25), ("O8", "C1", 2, 3.75)]


def test_price_drift(spark):
    kept = [("O3", "P1", "2024-05-02", 2, 0.5, 10.0), ("O2", "P1", "2024-05-02", 1, None, 8.0), ("O1", "P1", "2024-05-01", 4, 0.0, 0.0),
            ("O4", "P1", "2024-05-09", 1, 1.5, -3.0), ("O5", "P1", "2024-05-03", 1, 1.0, 5.0), ("O6", "P1", "bad", 1, 0.0, 5.0),
            ("O7", None, "2024-05-03", 1, 0.0, 5.0), ("O8", "P2", "2024-05-03", 0, 0.0, 5.0), ("O9", "P2", "2024-05-03", 3, 0.0, 6.0)]
    kept = spark.createDataFrame(kept, "order_id string, product_id string, order_date string, quantity bigint, discount double, revenue double")
    assert rows(prices.price_drift(kept)) == [
        ("O1", "P1", DATE(1), 0.0, None, None), ("O2", "P1", DATE(2), 8.0, 0.0, None), ("O3", "P1", DATE(2), 10.0, 8.0, 1.25),
        ("O4", "P1", DATE(9), 6.0, 10.0, 0.6), ("O9", "P2", DATE(3), 2.0, None, None)]


def test_sessions_over_midnight(spark):
    events = [(1, 7, AT(1, 23, 45), "view"), (2, 7, AT(2, 0, 15), "purchase"), (2, 7, AT(2, 0, 20), "purchase"), (3, 7, AT(2, 0, 51), "click"),
              (4, 7, AT(2, 1, 10), "purchase"), (5, 7, AT(4, 0, 0), None), (6, 8, AT(1, 23, 50), "view"), (7, None, AT(1), "view"), (8, 8, None, "view")]
    events = spark.createDataFrame(events, "event_id long, user_id long, ts timestamp_ntz, event_type string")
    assert rows(sessions.event_sessions(events.unionByName(events))) == [
        (7, AT(1, 23, 45), AT(2, 0, 20), 2, 1), (7, AT(2, 0, 51), AT(2, 1, 10), 2, 1), (7, AT(4), AT(4), 1, 0), (8, AT(1, 23, 50), AT(1, 23, 50), 1, 0)]


def test_buyers_of_any_period_from_stored_summaries(spark, tmp_path):
    orders = [("C1", 1), ("C2", 1), ("C1", 2), ("C3", 2), ("C2", 4), ("C4", 4), ("C4", 4), (None, 4)]
    orders = spark.createDataFrame([(c, dt.date(2024, m, 3), "Delivered") for c, m in orders] + [("C9", dt.date(2024, 1, 1), "Returned")],
                                   "customer_id string, order_date date, status string")
    path = str(tmp_path / "months")
    assert buyers.buyers_any_period(buyers.read_summaries(spark, path)).isEmpty()
    assert buyers.add_summaries(orders.where("order_date < '2024-02-01'"), path) == 1
    assert buyers.add_summaries(orders, path) == 2 and buyers.add_summaries(orders, path) == 0
    assert rows(buyers.buyers_any_period(buyers.read_summaries(spark, path))) == [
        ("2024-01", "2024-01", 2, 0), ("2024-01", "2024-02", 3, 0), ("2024-01", "2024-04", 4, 0),
        ("2024-02", "2024-02", 2, 1), ("2024-02", "2024-04", 4, 2), ("2024-04", "2024-04", 2, 1)]


def test_unusual_days(spark):
    """Revenue of 10 and 12 in turn, then a day without sales and one of 16 and 1 cent."""
    sales = [(dt.date(2024, 1, 1) + dt.timedelta(days=n), 10.0 + n % 2 * 2) for n in range(28)]
    sales += [(dt.date(2024, 1, 30), 16.01), (dt.date(2024, 1, 31), 16.0)]
    fact = spark.createDataFrame([("Toys", day, revenue, "Delivered") for day, revenue in sales] + [("Toys", DATE(1), 1.0, "Returned")],
                                 "category string, order_date date, net_revenue double, status string")
    assert rows(anomalies.daily_revenue_anomalies(fact)) == [("Toys", dt.date(2024, 1, 29), 0.0, 11.0, 1.0), ("Toys", dt.date(2024, 1, 30), 16.01, 11.0, 1.0)]
    assert anomalies.daily_revenue_anomalies(fact.where("false")).isEmpty()


def test_days_close_once_after_their_waiting_time(spark, tmp_path):
    source, days, aside = (str(tmp_path / name) for name in ("source", "days", "aside"))

    def arrive(*orders):
        if orders:
            orders_stream.write_drop_files(feed(spark, *orders), source)
        else:
            daily_revenue.write_end_of_stream(spark, source)
        stream = orders_stream.feed_stream(spark, source)
        daily_revenue.start_daily_revenue(stream, days, days + "-checkpoint").awaitTermination()
        daily_revenue.start_set_aside(stream, aside, aside + "-checkpoint").awaitTermination()
        return rows(daily_revenue.read_daily_revenue(spark, days))

    assert arrive(("O1", "C1", AT(1), "Pending", 10.0, "2024-05-01"), ("O2", "C1", AT(2), "Delivered", 5.0, "2024-05-02"),
                  ("O3", "C1", AT(2), "Delivered", 1.0, "2024-07-30"), (None, "C1", AT(2), "Delivered", 1.0, "2024-05-02")) == []
    assert arrive(("O1", "C1", AT(8), "delivered ", 11.0, "2024-05-01"), ("O4", "C1", AT(8), "Delivered", None, "x")) == []
    closed = [(DATE(1), 1, 11.0)]
    assert arrive(("O5", "C1", AT(9), "Delivered", 9.0, "2024-05-01"), ("O2", "C1", AT(9), "Returned", 5.0, "2024-05-02")) == closed
    assert arrive() == closed + [(dt.date(2024, 7, 30), 1, 1.0)]
    found = spark.read.parquet(aside).select("order_id", "reason")
    assert rows(found) == [("O4", "bad order_date"), ("O5", "late"), (None, "missing order_id")]


def test_forecast_of_a_seasonal_product(spark):
    """4 units a month and 8 in December, with a bulk order; another product was sold once, long ago."""
    months = [dt.date(2021 + n // 12, n % 12 + 1, 1) for n in range(35)]
    units = [("P1", m, 400 if m == dt.date(2023, 5, 1) else 8 if m.month == 12 else 4) for m in months] + [("P2", dt.date(2020, 1, 1), 9)]
    later = [("P1", dt.date(2023, 12, 1), 10), ("P1", dt.date(2024, 1, 1), 500), ("P3", dt.date(2024, 1, 1), 1)]
    table = spark.createDataFrame(units + later, "product_id string, month date, units bigint")
    found = forecast.demand_forecast(table, "2023-12")
    assert [(p, m, round(u, 9)) for p, m, u in rows(found)] == [
        ("P1", "2023-12", 8.0), ("P1", "2024-01", 4.0), ("P1", "2024-02", 4.0), ("P2", "2023-12", 0.0), ("P2", "2024-01", 0.0), ("P2", "2024-02", 0.0)]
    assert rows(found) == rows(forecast.demand_forecast(spark.createDataFrame(units, table.schema), "2023-12"))
    assert [round(x, 9) for x in rows(forecast.forecast_errors(found, table))[0]] == [502.0, 502.0]
    assert forecast.demand_forecast(table.where("false"), "2023-12").isEmpty()


def test_forecast_beats_last_year(spark, sf_mid):
    found = queries.demand_forecast(spark, sf_mid)
    units = forecast.monthly_units(queries.clean_orders(spark, sf_mid))
    errors = forecast.forecast_errors(found, units).first()
    assert errors.forecast_error <= 0.9 * errors.last_year_error
