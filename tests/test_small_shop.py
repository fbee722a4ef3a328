"""Results worked out by hand over a made-up shop: a product listed twice, a dropped one, an
unknown and a NULL customer, an undated order and an order given away."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderstar.functions.text import normalize_title
from orderstar.operators import cleaning, insights, joins, reports, star
from orderstar.operators.changes import table_changes
from orderstar.operators.profile import SchemaError
from orderstar.operators.quantiles import exact_quantiles
from orderstar.plans import pipeline, reconciliation
from orderstar.plans.revenue_ledger import RevenueLedger
from orderstar.sources import landing
from orderstar.sources.tables import read_checked, read_raw_csv

DAY = dt.datetime(2024, 1, 1)
FEED = ("order_id string, customer_id string, product_id string, order_date string, quantity bigint, discount double, "
        "revenue double, shipping_city string, status string, channel string, payment_method string, batch_file string, "
        "line_no bigint, ingested_at timestamp")
ORDERS = [
    ("O1", "C1", "P1", "2024-01-05", 1, 0.0, 100.0, "ulm", "Delivered", "Web", "Card"),
    ("O2", "C1", "P2", "2024-02-05", 2, 0.2, 80.0, "Ulm", "delivered ", "Web", "Card"),   # listed twice
    ("O3", "C9", "P1", "2024-02-06", 1, 0.0, 50.0, None, "Delivered", "App", None),       # unknown customer
    ("O4", None, "P3", "not-a-date", 1, 1.0, 0.0, "Bonn", "Delivered", "App", "Cash"),    # dropped product
    ("O5", "C2", "P2", "2024-02-07", 1, 0.0, 70.0, "Bonn", "Returned", "Web", "Cash"),
]


@pytest.fixture(scope="module")
def shop(spark):
    feed = spark.createDataFrame([(*o, "f1", n + 2, DAY) for n, o in enumerate(ORDERS)], FEED)
    customers = spark.createDataFrame(
        [("C1", "Ann", "ann@mail.com", None, "ulm", "Consumer", 30.0, "2023-01-01", 2), ("C2", "Bo", None, None, "Bonn", "Corporate", None, "x", 3)],
        "customer_id string, name string, email string, phone string, city string, segment string, age double, signup_date string, line_no bigint")
    products = spark.createDataFrame(
        [("P1", "Pen", "Office", None, 50.0, 100.0, 2), ("P2", "Cup", "Home", "B", 25.0, 50.0, 3), ("P2", "Cup", "Home", "B", 45.0, 50.0, 4),
         ("P3", "Gift", "Home", "B", 1.0, 0.0, 5)],
        "product_id string, product_name string, category string, brand string, cost_price double, sell_price double, line_no bigint")
    return {"customers": customers, "products": products, "orders": feed}


@pytest.fixture(scope="module")
def tables(shop):
    cleaned = pipeline.clean_all(shop)
    return cleaned, pipeline.transform_all(cleaned, "2024-06-01")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports(tables):
    fact = tables[1]["fact_orders"]
    assert rows(reports.report_monthly_revenue(fact).where("year_month is not null")) == [("2024-01", 1, 100.0), ("2024-02", 3, 210.0)]
    assert rows(reports.report_channel_performance(fact)) == [("App", 2, 50.0), ("Web", 3, 260.0)]


def test_an_order_counts_once(tables):
    cleaned, built = tables
    orders = star.with_financials(cleaned.orders)
    assert rows(insights.revenue_by_shipping_city(orders)) == [("Bonn", 1, 0.0), ("Ulm", 2, 180.0), ("Unknown", 1, 50.0)]
    assert rows(insights.discount_impact(orders)) == [("10-20%", 1, 2, 80.0, 20.0), ("40-100%", 1, 1, 0.0, None), ("none", 2, 2, 150.0, 0.0)]
    assert rows(insights.repeat_purchase_rate(orders, built["dim_customers"])) == [(2023, 1, 1, 100.0)]
    # Once for each listing of its product.
    assert rows(insights.margin_band_revenue(orders, built["dim_products"])) == [("0-20%", 1, 80.0), ("40-60%", 3, 230.0)]


def test_the_segment_join_is_left_out(tables):
    cleaned, built = tables
    fact = star.fact_orders(cleaned.orders, None, built["dim_products"])
    plan = reports.report_monthly_revenue(fact)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" not in plan
    assert rows(reports.report_monthly_revenue(fact)) == rows(reports.report_monthly_revenue(built["fact_orders"]))


@pytest.mark.parametrize("keep", ["false", "order_date = 'not-a-date'"])
def test_refresh_of_empty_and_undated_feeds(shop, tmp_path, keep):
    out = str(tmp_path / "out")
    counts = dict(rows(pipeline.run_full_refresh({**shop, "orders": shop["orders"].where(keep)}, out, "2024-06-01")))
    fact = pipeline.read_warehouse(shop["orders"].sparkSession, out + "/warehouse")["fact_orders"]
    assert fact.count() == counts["fact_orders"] and dict(fact.dtypes)["order_year"] == "int"


def test_disagreeing_reports_stop_the_refresh(spark):
    checks = spark.createDataFrame([("status_orders", 1e9, 1e9 - 1, False)], "check_name string, expected double, actual double, ok boolean")
    with pytest.raises(reconciliation.ReconciliationError, match="status_orders"):
        reconciliation.assert_reconciled(checks)


def test_whole_failure_message(tables, tmp_path, monkeypatch):
    message = "first line\n" + "x" * 5000

    def fail(*_):
        raise ValueError(message)
    monkeypatch.setitem(pipeline.REPORTS, "report_total_kpis", fail)
    done = {r.report: r.error for r in pipeline.report_export(tables[1], str(tmp_path)).collect()}
    assert done.pop("report_total_kpis") == "ValueError: " + message and set(done.values()) == {None}


def test_csv_fields(spark):
    long = "a,b " * 30_000
    lines = [',a,b', '"x ""y"", z",,', f'1,"{long}",2', '', 'a"b,c"d,e', '"ab"c,d', 'a "b,c', '"",""""']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(landing.split_csv_record("line")).collect()
    assert [r[0] for r in got] == [["", "a", "b"], ['x "y", z', "", ""], ["1", long, "2"], [""],
                                    ['a"b,c"d', "e"], ['"ab"c', "d"], ['a "b', "c"], ["", '"']]
    numbers = ["1.5", " -2e3", ".5", "nan", "inf", "1.5d", "1.5f", "0x1p3", "1,5"]
    got = spark.createDataFrame([(x,) for x in numbers], "v string").select(landing.typed(F.col("v"), "double")).collect()
    assert [r[0] for r in got] == [1.5, -2000.0, 0.5] + [None] * 6


def test_long_title(spark):
    text = " ".join(["Word"] * 100_000)
    assert spark.createDataFrame([(text,)], "t string").select(normalize_title("t")).first()[0] == text


def test_quantiles_with_infinite_values(spark):
    values = [-math.inf, 1.0, 2.0, 2.0, 5.0, 1.7e308, -1.7e308, math.inf, math.inf, math.nan, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0], bins=8) == ([-math.inf, 1.0, 2.0, 1.7e308, math.inf], 9)


def test_one_failing_report_leaves_the_others(shop, tmp_path, monkeypatch):
    def fail(*_):
        raise ValueError("no customers today")
    monkeypatch.setitem(pipeline.REPORTS, "02_monthly_revenue", fail)
    with pytest.raises(pipeline.ReportFailure, match="02_monthly_revenue"):
        pipeline.run_full_refresh(shop, str(tmp_path), "2024-06-01")
    assert sorted(p.name for p in (tmp_path / "reports").iterdir()) == sorted(f"{n}.csv" for n in pipeline.REPORTS if n != "02_monthly_revenue")


def test_no_table_is_opened_after_a_failing_one(spark, shop, tmp_path):
    shop["customers"].drop("email").write.parquet(f"{tmp_path}/customers.parquet")
    with pytest.raises(SchemaError, match="customers.*email"):
        read_checked(spark, str(tmp_path))


def test_cleaning_counts_are_stored_with_the_clean_tables(spark, shop, tmp_path):
    twice = {**shop, "orders": shop["orders"].unionByName(shop["orders"].limit(2))}
    assert rows(pipeline.store_clean(twice, str(tmp_path))) == [("customers", 2, 2), ("orders", 7, 5), ("products", 4, 3)]
    audit = {(r.table_name, r.metric): r.value for r in spark.read.parquet(f"{tmp_path}/cleaning_audit").collect()}
    assert audit["orders", "duplicates_removed"] == 2 and audit["customers", "median_age"] == 30 and audit["products", "invalid_price_dropped"] == 1
    assert spark.read.parquet(f"{tmp_path}/orders_clean").where("status = 'Delivered'").count() == 4


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_files_keep_the_first_row_and_odd_numbers_out(spark, tmp_path, multi_line):
    header = "customer_id,name,email,city,segment,signup_date,age\n"
    (tmp_path / "customers_1.csv").write_text(header + "C1,First,,,,,31\nC2,Bo,,,,,1.5d\n")
    # The second file is larger, so it is read first.
    (tmp_path / "customers_2.csv").write_text(header + "C1,Second,,,,,40\n" + "C3,Cy,,,,,inf\n" * 500)
    (tmp_path / "products.csv").write_text("product_id,product_name,category,cost_price,sell_price\nP1,Pen,Office,1,1.5d\n")
    (tmp_path / "orders.csv").write_text("order_id,customer_id,product_id,order_date,quantity,revenue,status\nO1,C1,P1,2024-01-05,1.0,2,Delivered\n")
    raw = read_raw_csv(spark, str(tmp_path), multi_line=multi_line)
    kept = cleaning.dedup_customers(raw["customers"]).select("customer_id", "name", "age")
    assert rows(kept) == [("C1", "First", 31.0), ("C2", "Bo", None), ("C3", "Cy", None)]
    assert raw["products"].first().sell_price is None and raw["orders"].first().quantity is None


def test_missing_ids_are_spread(spark):
    orders = spark.range(900).selectExpr("id AS order_id", "CASE WHEN id % 3 = 0 THEN 'P1' WHEN id % 3 = 1 THEN 'P' || id END AS product_id")
    products = spark.createDataFrame([("P1", "Pen"), (None, "Nothing")], "product_id string, product_name string")
    hot = joins.hot_keys(orders, "product_id", 8)
    assert hot == {"P1": 3, None: 3}
    found = joins.salted_join(orders, products, "product_id", hot, "left", ["order_id"])
    assert found.count() == 900 and found.where("product_name = 'Pen'").count() == 301 and found.where("product_name = 'Nothing'").isEmpty()


def test_changes_between_two_stars(tables, spark):
    built = tables[1]
    assert pipeline.warehouse_changes(built, built).isEmpty()
    changed = {**built, "dim_products": built["dim_products"].where("cost_price != 45").withColumn("brand", F.expr("nullif(brand, 'B')")),
               "dim_customers": built["dim_customers"].withColumn("customer_id", F.expr("nullif(customer_id, 'C2')"))}
    assert rows(pipeline.warehouse_changes(built, changed)) == [
        ("dim_customers", "C2", "removed", 1, 0, None), ("dim_customers", None, "added", 0, 1, None),
        ("dim_products", "P2", "changed", 2, 1, ["product_id", "product_name", "category", "brand", "cost_price", "sell_price", "margin_pct", "price_tier"])]


def test_rows_of_an_id_are_compared_as_a_collection(spark):
    version = lambda *values: spark.createDataFrame(values, "id string, a int, b string")
    old = version(("1", 1, "x"), ("1", 2, "y"), ("2", None, "x"), ("2", None, "x"), ("3", 0, "z"), (None, 1, None))
    new = version(("1", 2, "x"), ("1", 1, "y"), ("2", None, "x"), ("3", 0, None), (None, None, "1"))
    assert rows(table_changes(old, new, "id")) == [
        ("1", "changed", 2, 2, []), ("2", "changed", 2, 1, ["id", "a", "b"]), ("3", "changed", 1, 1, ["b"]), (None, "changed", 1, 1, ["a", "b"])]


def test_new_files_take_back_what_earlier_ones_added(spark, tmp_path):
    """A returned order, one that moves to another month, a file that holds older rows than
    an earlier one, and a stop before a run's last part is written."""
    day = lambda n: dt.datetime(2024, 3, n)
    feed = [("f1", 1, day(1), "O1", "2024-01-05", "Delivered", 10.0), ("f1", 2, day(1), "O2", "2024-01-06", " delivered", None),
            ("f1", 3, day(5), "O3", "2024-02-01", "Delivered", 7.0), ("f2", 1, day(2), "O1", "2024-01-05", "Returned", 10.0),
            ("f2", 2, day(2), "O3", "2024-01-01", "Pending", 7.0), ("f3", 1, day(3), "O2", "2024-02-06", "Delivered", 2.5),
            ("f3", 1, day(3), "O2", "2024-02-06", "Delivered", 2.5), ("f3", 2, day(3), None, "2024-02-06", "Delivered", 9.0)]
    feed = spark.createDataFrame(feed, "batch_file string, line_no bigint, ingested_at timestamp_ntz, order_id string, order_date string, status string, revenue double")
    expected = [("f1", "2024-01", 2, 10.0), ("f1", "2024-02", 1, 7.0), ("f2", "2024-01", -1, -10.0), ("f3", "2024-01", -1, 0.0), ("f3", "2024-02", 1, 2.5)]
    for files_per_run in (1, 2, None):
        ledger = RevenueLedger(spark, f"{tmp_path}/{files_per_run}")
        while ledger.load(feed, files_per_run):
            pass
        assert rows(ledger.changes()) == expected and rows(ledger.monthly_revenue()) == [("2024-02", 2, 9.5)]

    ledger = RevenueLedger(spark, f"{tmp_path}/stopped")
    assert ledger.load(feed, 2) == 2 and rows(ledger.changes()) == expected[:3]
    spark.createDataFrame([("f3", "2024-01", 5, 5)], ledger.KINDS["changes"]).write.parquet(f"{ledger.path}/changes/run=99999999999999999999-stopped")
    assert ledger.load(feed) == 1 and ledger.load(feed) == 0 and rows(ledger.changes()) == expected


def test_only_rows_of_changed_ids_move_when_columns_are_compared(spark):
    schema = "id string, n int"
    old = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema)
    new = spark.createDataFrame([("a", 2), ("c", 1), (None, 2)], schema)
    changes = table_changes(old, new, "id")
    # Rows of other ids are held back by a broadcast mark, not by the join with the changed ids.
    assert "BroadcastHashJoin" in changes._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: (r["change"], r["changed_columns"]) for r in changes.collect()} == {
        "a": ("changed", ["n"]), "b": ("removed", None), "c": ("added", None), None: ("changed", ["n"])}
