"""A made-up shop with two customers that have been inactive for long."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.operators import erasure
from orderstar.plans import pipeline
from orderstar.plans.customer_erasure import erase_inactive_customers

DAY = dt.datetime(2024, 1, 1)
CUSTOMER = ("customer_id string, name string, email string, phone string, city string, segment string, age double, "
            "signup_date string, line_no bigint")
FEED = ("order_id string, customer_id string, product_id string, order_date string, quantity bigint, discount double, "
        "revenue double, shipping_city string, status string, channel string, payment_method string, batch_file string, "
        "line_no bigint, ingested_at timestamp")


@pytest.fixture(scope="module")
def shop(spark):
    customers = [("C1", "Ann", "ann@mail.com", "1", "Ulm", "Consumer", 30.0, "2020-01-01", 2),    # a late, cancelled order
                 ("C2", "Bo", "bo@mail.com", "2", "Bonn", "Corporate", 50.0, "2020-01-01", 3),    # exactly a year and a day
                 ("C3", "Cy", "cy@mail.com", "3", "Kiel", "Consumer", None, "2021-05-05", 4),     # never ordered
                 ("C4", "Di", "di@mail.com", "4", "Jena", "Consumer", 40.0, "unknown", 5),        # no valid date
                 ("C5", "Ed", "ed@mail.com", "5", "Suhl", "Consumer", 40.0, "2023-03-01", 6)]     # exactly a year
    orders = [("O1", "C1", "2024-02-29", 10.0, "Cancelled"), ("O2", "C2", "2023-02-28", 20.0, "Delivered"),
              ("O3", "C2", "x", 5.0, "Delivered"), ("O4", "C9", "2020-01-01", 7.0, "Delivered"), ("O5", None, "2024-02-01", 1.0, "Delivered")]
    feed = [(o, c, "P1", day, 1, 0.0, revenue, "Ulm", status, "Web", "Card", "f1", n, DAY) for n, (o, c, day, revenue, status) in enumerate(orders)]
    product = ("P1", "Pen", "Office", "B", 5.0, 10.0, 2)
    return {"customers": spark.createDataFrame(customers, CUSTOMER), "orders": spark.createDataFrame(feed, FEED),
            "products": spark.createDataFrame([product], "product_id string, product_name string, category string, brand string, "
                                              "cost_price double, sell_price double, line_no bigint")}


def stored_text(folder):
    return "".join(p.read_text() for kind in ("clean", "reports") for p in (folder / kind).rglob("part-*.csv"))


def sales(spark, out):
    fact = pipeline.read_warehouse(spark, f"{out}/warehouse")["fact_orders"]
    return fact, fact.agg(F.count("order_id"), F.sum("revenue")).first()


def test_erased_data_is_gone_and_stays_away(spark, shop, tmp_path):
    out = str(tmp_path)
    pipeline.run_full_refresh(shop, out, "2024-06-01")
    before = sales(spark, out)[1]
    assert "Bo," in stored_text(tmp_path)

    found = {r.customer_id: r for r in erase_inactive_customers(shop, out, run_date="2024-06-01").collect()}
    assert {c for c, r in found.items() if r.erased} == {"C2", "C3"} and len(found) == 5
    assert tuple(found["C2"]) == ("C2", None, None, None, None, "Corporate", None, None, True)
    assert tuple(found["C1"]) == ("C1", "Ann", "ann@mail.com", "1", "Ulm", "Consumer", 30.0, dt.date(2020, 1, 1), False)

    def check():
        fact, after = sales(spark, out)
        assert after == before
        assert {r.order_id: r.shipping_city for r in fact.collect()} == {"O1": "Ulm", "O2": "Unknown", "O3": "Unknown", "O4": "Ulm", "O5": "Ulm"}
        text = stored_text(tmp_path)
        assert "Ann" in text and not any(word in text for word in ("Bo,", "bo@", "Bonn", "Cy,", "cy@", "Kiel"))
        listed = pipeline.erased_customers(spark, out).collect()
        assert sorted(map(tuple, listed)) == [("C2", dt.date(2024, 2, 29)), ("C3", dt.date(2024, 2, 29))]

    check()
    pipeline.run_full_refresh(shop, out, "2024-06-01")
    check()
    erase_inactive_customers(shop, out, run_date="2024-06-01")
    check()


def test_orders_of_other_customers_stay_in_place(spark):
    # Made-up orders: half of them belong to one erased customer, some to nobody.
    orders = spark.range(1000).select(F.format_string("O%d", "id").alias("order_id"), F.lit("P1").alias("product_id"), F.lit("Oslo").alias("shipping_city"),
                                      F.when(F.col("id") % 2 == 0, "C0").when(F.col("id") % 5 > 0, F.format_string("C%d", "id")).alias("customer_id"))
    found = erasure.erase_orders(orders, spark.createDataFrame([("C0",), ("C0",), ("C3",)], "customer_id string"))
    cities = {(r.customer_id, r.shipping_city): r["count"] for r in found.groupBy("customer_id", "shipping_city").count().collect()}
    assert cities[("C0", "Unknown")] == 500 and cities[("C3", "Unknown")] == 1 and cities[(None, "Oslo")] == 100
    assert sum(cities.values()) == 1000 and sum(n for (_, city), n in cities.items() if city == "Unknown") == 501
    assert "Union" in found._jdf.queryExecution().executedPlan().toString()
