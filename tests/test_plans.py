"""Pipeline stages, stores and streams: failure handling, restarts, idempotency and
round trips. Each test writes into its own fresh temporary folder."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderstar.operators import cleaning, insights, profile, star
from orderstar.operators.dedup import keep_first, keep_last
from orderstar.plans import incremental, pipeline
from orderstar.schemas import LOAD_ORDER
from orderstar.sources import files
from orderstar.sources.tables import read_raw, read_table
from orderstar.streaming import orders as orders_stream


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"orderstar-{prefix}-")


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_validation_names_missing_columns_and_stops(spark, sf_small):
    raw = read_raw(spark, sf_small)
    broken = dict(raw, products=raw["products"].drop("sell_price", "category"))
    with pytest.raises(profile.SchemaError) as err:
        pipeline.ingest_all(broken)
    assert err.value.table == "products" and err.value.missing == ["category", "sell_price"]
    # The first failing table stops the check even when a later one is also broken.
    broken2 = dict(broken, orders=raw["orders"].drop("status"))
    with pytest.raises(profile.SchemaError) as err2:
        pipeline.validate(broken2)
    assert err2.value.table == "products"


def test_full_refresh_fails_before_writing_on_bad_input(spark, sf_small):
    raw = read_raw(spark, sf_small)
    out = _fresh("refresh-bad")
    with pytest.raises(profile.SchemaError):
        pipeline.run_full_refresh(dict(raw, customers=raw["customers"].drop("email")), out)
    assert os.listdir(out) == []


def test_full_refresh_rerun_gives_identical_outputs(spark, sf_small):
    raw = read_raw(spark, sf_small)
    out = _fresh("refresh")
    first = _rows(pipeline.run_full_refresh(raw, out, "2026-01-01"))
    fact1 = _rows(spark.read.parquet(f"{out}/warehouse/fact_orders"))
    second = _rows(pipeline.run_full_refresh(raw, out, "2026-01-01"))
    fact2 = _rows(spark.read.parquet(f"{out}/warehouse/fact_orders"))
    assert first == second and fact1 == fact2
    assert sorted(os.listdir(f"{out}/reports")) == sorted(f"{n}.csv" for n in pipeline.REPORTS)
    part_files = [f for f in os.listdir(f"{out}/reports/02_monthly_revenue.csv") if f.endswith(".csv")]
    assert len(part_files) == 1


def test_report_export_records_a_failure_and_runs_the_rest(spark, sf_small):
    raw = read_raw(spark, sf_small)
    star_tables = pipeline.transform_all(pipeline.clean_all(raw), "2026-01-01")
    # A fact without its channel column makes exactly the channel report fail.
    broken = dict(star_tables, fact_orders=star_tables["fact_orders"].drop("channel"))
    out = _fresh("export")
    result = {r["report"]: r for r in pipeline.report_export(broken, out).collect()}
    assert result["08_channel_performance"]["error"] is not None
    assert result["08_channel_performance"]["row_count"] is None
    ok = [n for n, r in result.items() if r["error"] is None]
    assert len(ok) == 9
    with pytest.raises(pipeline.ReportFailure):
        pipeline.report_export(broken, _fresh("export2"), fail_on_error=True)


def test_clean_csv_round_trip(spark):
    # Made-up rows with commas, quotes, a line break, padding, an empty text and NULLs.
    customers = spark.createDataFrame(
        [("C1", 'Lee, "Al"', "a@b.com", None, "Multi\nLine", "", 30.5, dt.date(2020, 1, 2)),
         ("C2", None, None, "9 1", " Vennic ", "Consumer", None, None)],
        "customer_id string, name string, email string, phone string, city string, "
        "segment string, age double, signup_date date")
    products = spark.createDataFrame([("P1", "Mug", "Kitchen", "Unknown", 1.0, 2.0, 50.0)],
                                     "product_id string, product_name string, category string, "
                                     "brand string, cost_price double, sell_price double, margin_pct double")
    orders = spark.createDataFrame(
        [("O1", "C1", "P1", dt.date(2023, 1, 1), 2, 0.1, 12345678.9, "Unknown", "Delivered", None, "UPI", 0)],
        "order_id string, customer_id string, product_id string, order_date date, quantity bigint, "
        "discount double, revenue double, shipping_city string, status string, channel string, "
        "payment_method string, is_outlier int")
    out = _fresh("csv")
    counts = pipeline.clean_csv_sink({"customers": customers, "products": products, "orders": orders}, out)
    assert counts == {"customers_clean": 2, "products_clean": 1, "orders_clean": 1}
    assert _rows(pipeline.read_clean_csv(spark, out, "customers")) == _rows(customers)
    assert _rows(pipeline.read_clean_csv(spark, out, "orders")) == _rows(orders)


def test_warehouse_round_trip_keeps_types(spark, sf_small):
    raw = read_raw(spark, sf_small)
    star_tables = pipeline.transform_all(pipeline.clean_all(raw), "2026-01-01")
    out = _fresh("warehouse")
    written = pipeline.warehouse_load(star_tables, out)
    back = pipeline.read_warehouse(spark, out)
    for name in pipeline.STAR_TABLES:
        assert back[name].schema.simpleString() == star_tables[name].schema.simpleString()
        assert written[name] == back[name].count()
    assert _rows(back["fact_orders"]) == _rows(star_tables["fact_orders"])


def test_incremental_load_resumes_without_loss_or_double_load(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    path = _fresh("inc")
    store = incremental.FirstRowStore(spark, path)
    assert store.load(feed, 100)["files"] > 0
    # A run that stopped after writing its rows but before its file list is invisible.
    stopped = f"{path}/rows/run=stopped"
    feed.limit(5).select(*incremental.FEED_COLUMNS).write.parquet(stopped)
    assert "run=stopped" not in store.committed_runs()
    store.load_all(feed, 150)
    expected = keep_first(feed, "order_id", LOAD_ORDER)
    assert _rows(store.stored()) == _rows(expected.select(*incremental.FEED_COLUMNS))
    # Offering every file again adds nothing.
    assert store.load(feed)["rows"] == 0
    assert store.stored().count() == expected.count()


def test_latest_row_store_is_order_independent_and_idempotent(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    expected = _rows(keep_last(feed.where(F.col("order_id").isNotNull()), "order_id", LOAD_ORDER)
                     .select(*incremental.FEED_COLUMNS))
    day = F.dayofmonth("ingested_at")
    parts = [feed.where(day <= 10), feed.where((day > 10) & (day <= 20)), feed.where(day > 20)]
    one_by_one = incremental.LatestRowStore(spark, _fresh("upsert-a"))
    for part in reversed(parts):
        one_by_one.merge(part)
    assert one_by_one.merge(parts[1]) == 0
    all_at_once = incremental.LatestRowStore(spark, _fresh("upsert-b"))
    all_at_once.merge(feed)
    assert _rows(one_by_one.current()) == expected == _rows(all_at_once.current())


def test_stream_restart_neither_loses_nor_double_counts(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    base = _fresh("stream")
    source, log, ck = f"{base}/source", f"{base}/log", f"{base}/checkpoint"
    month = F.month("ingested_at")
    for wave in [feed.where(month <= 4), feed.where((month > 4) & (month <= 8)), feed.where(month > 8)]:
        orders_stream.write_drop_files(wave, source)
        orders_stream.start_order_state(orders_stream.feed_stream(spark, source), log, ck).awaitTermination()
    # A replay of the last epoch (as after a crash before its commit) leaves the same log.
    state = orders_stream.read_order_state(spark, log)
    first = orders_stream.first_rows(state)
    expected = keep_first(feed.where(F.col("order_id").isNotNull()), "order_id", LOAD_ORDER)
    assert _rows(first) == _rows(expected.select(*incremental.FEED_COLUMNS))
    # Restarting with nothing new changes nothing.
    orders_stream.start_order_state(orders_stream.feed_stream(spark, source), log, ck).awaitTermination()
    assert _rows(orders_stream.first_rows(orders_stream.read_order_state(spark, log))) == _rows(first)
    # Compacting the log keeps the state; epochs after the base are still applied.
    assert orders_stream.compact_order_state(spark, log) == expected.count()
    orders_stream.write_drop_files(feed.where(month == 12), source)
    orders_stream.start_order_state(orders_stream.feed_stream(spark, source), log, ck).awaitTermination()
    assert _rows(orders_stream.first_rows(orders_stream.read_order_state(spark, log))) == _rows(first)
    latest = keep_last(feed.where(F.col("order_id").isNotNull()), "order_id", LOAD_ORDER)
    state = orders_stream.read_order_state(spark, log)
    assert _rows(state.select("order_id", "latest.line_no", "latest.batch_file")) == _rows(
        latest.select("order_id", "line_no", "batch_file"))


def test_approx_distinct_buyers_within_bounds(spark, sf_mid):
    raw = read_raw(spark, sf_mid)
    cleaned = pipeline.clean_all(raw)
    fact = pipeline.transform_all(cleaned, "2026-01-01")["fact_orders"]
    got = {r["year_month"]: r for r in insights.approx_distinct_buyers(fact).collect()}
    d = star.delivered(fact).where(F.col("customer_id").isNotNull() & F.col("year_month").isNotNull())
    exact = {r["year_month"]: r for r in d.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("buyers")).collect()}
    assert got.keys() == exact.keys()
    within5 = 0
    for m, e in exact.items():
        assert got[m]["orders"] == e["orders"]
        err = abs(got[m]["buyers"] - e["buyers"]) / e["buyers"]
        assert err <= 0.10
        within5 += err <= 0.05
        if e["buyers"] <= 100:
            assert got[m]["buyers"] == e["buyers"]
    assert within5 >= 0.95 * len(exact)


def test_approx_revenue_quartiles_rank_error(spark, sf_mid):
    orders = cleaning.clean_orders(read_table(spark, sf_mid, "order_feed"))
    row = insights.approx_revenue_quartiles(orders).first()
    values = sorted(r[0] for r in orders.where(F.col("revenue").isNotNull()).select("revenue").collect())
    n = len(values)
    assert row["n_values"] == n
    for p, v in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_quarantine_splits_every_row_once(spark, odd_dir):
    from orderstar.operators import quality
    feed = read_table(spark, odd_dir, "order_feed")
    out = _fresh("quarantine")
    valid, bad = quality.write_split(feed, out)
    assert valid.columns == feed.columns and bad.where("reason IS NULL").isEmpty() and not bad.isEmpty()
    assert sorted(map(repr, valid.unionByName(bad.drop("reason")).collect())) == sorted(map(repr, feed.collect()))
    assert spark.read.parquet(f"{out}/passed=true").count() == valid.count()


def test_failing_landing_files_are_named(spark, sf_mid):
    from orderstar.sources import landing
    lf = read_table(spark, sf_mid, "landing_files")
    failing = {r["file_name"]: r["missing_columns"] for r in landing.failing_files(lf).collect()}
    checks = landing.schema_check(lf).where(~F.col("present"))
    assert set(failing) == {r["file_name"] for r in checks.collect()}
    parsed_files = {r[0] for r in landing.csv_scan_orders(lf).select("file_name").distinct().collect()}
    assert not parsed_files & set(failing)


def test_table_page_bounds(spark, sf_small):
    dim = star.dim_customers(cleaning.clean_customers(read_table(spark, sf_small, "customers")), "2026-01-01")
    n = dim.count()
    ids = [r[0] for r in dim.orderBy("customer_id").select("customer_id").collect()]
    last_page = -(-n // 30)
    assert [r[0] for r in insights.table_page(dim, "customer_id", 2, 30).select("customer_id").collect()] == ids[30:60]
    assert insights.table_page(dim, "customer_id", last_page, 30).count() == n - 30 * (last_page - 1)
    assert insights.table_page(dim, "customer_id", last_page + 1, 30).count() == 0
    with pytest.raises(ValueError):
        insights.table_page(dim, "customer_id", 0, 30)
    # Keyset paging walks the same rows page by page.
    walked, after = [], None
    while True:
        page = [r[0] for r in insights.table_page_after(dim, "customer_id", after, 30)
                .select("customer_id").collect()]
        if not page:
            break
        walked += page
        after = page[-1]
    assert walked == ids


def test_kept_orders_are_stored_without_load_columns(spark, sf_small):
    raw = read_raw(spark, sf_small)
    kept = pipeline.clean_all(raw).kept_orders
    assert kept.columns == [c for c in raw["orders"].columns if c not in LOAD_ORDER]
    assert kept.count() == raw["orders"].select("order_id").distinct().count()


def test_stage_table_reads_back_the_same_rows(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    staged = files.stage_table(keep_first(feed, "order_id", LOAD_ORDER), "test-stage")
    assert _rows(staged) == _rows(keep_first(feed, "order_id", LOAD_ORDER))


def test_pipeline_runs_from_csv_files(spark, sf_small):
    from orderstar.sources.tables import read_raw_csv
    raw = read_raw(spark, sf_small)
    folder = _fresh("rawcsv")
    # One file per kind, rows in file order, written as CSV with headers.
    for kind, name in [("customers", "customers.csv"), ("products", "products.csv")]:
        (raw[kind].orderBy("line_no").drop("line_no").coalesce(1)
         .write.options(**files.CSV_WRITE_OPTIONS).csv(f"{folder}/{kind}_dir"))
        part = [f for f in os.listdir(f"{folder}/{kind}_dir") if f.endswith(".csv")][0]
        os.rename(f"{folder}/{kind}_dir/{part}", f"{folder}/{name}")
    (raw["orders"].orderBy(*LOAD_ORDER).select(*[c for c in raw["orders"].columns
                                                  if c not in ("batch_file", "line_no", "ingested_at")])
     .coalesce(1).write.options(**files.CSV_WRITE_OPTIONS).csv(f"{folder}/orders_dir"))
    part = [f for f in os.listdir(f"{folder}/orders_dir") if f.endswith(".csv")][0]
    os.rename(f"{folder}/orders_dir/{part}", f"{folder}/orders.csv")
    csv_raw = read_raw_csv(spark, folder)
    assert _rows(cleaning.clean_customers(csv_raw["customers"])) == _rows(cleaning.clean_customers(raw["customers"]))
    assert _rows(cleaning.clean_products(csv_raw["products"])) == _rows(cleaning.clean_products(raw["products"]))
    assert _rows(cleaning.clean_orders(csv_raw["orders"])) == _rows(cleaning.clean_orders(raw["orders"]))
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, _fresh("empty"))


def test_adhoc_sql_over_the_stored_star(spark, sf_small):
    raw = read_raw(spark, sf_small)
    out = _fresh("adhoc")
    pipeline.warehouse_load(pipeline.transform_all(pipeline.clean_all(raw), "2026-01-01"), out)
    got = pipeline.adhoc_sql(spark, out, """
        SELECT f.order_year, count(*) AS n FROM fact_orders f
        JOIN dim_customers c ON f.customer_id = c.customer_id
        WHERE f.status = 'Delivered' GROUP BY f.order_year""")
    fact = pipeline.read_warehouse(spark, out)["fact_orders"]
    dim = pipeline.read_warehouse(spark, out)["dim_customers"]
    expected = (fact.where(F.col("status") == "Delivered").join(dim, "customer_id")
                .groupBy("order_year").count())
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, expected.select("order_year", "count").collect()), key=str)


def test_csv_input_missing_a_required_column_fails_before_typing(spark, sf_small):
    from orderstar.sources.tables import read_raw_csv
    raw = read_raw(spark, sf_small)
    folder = _fresh("rawcsv-bad")
    for kind, df in [("customers", raw["customers"].drop("email")), ("products", raw["products"]),
                     ("orders", raw["orders"])]:
        df.coalesce(1).write.options(**files.CSV_WRITE_OPTIONS).csv(f"{folder}/{kind}_dir")
        part = [f for f in os.listdir(f"{folder}/{kind}_dir") if f.endswith(".csv")][0]
        os.rename(f"{folder}/{kind}_dir/{part}", f"{folder}/{kind}.csv")
    with pytest.raises(profile.SchemaError) as err:
        read_raw_csv(spark, folder)
    assert err.value.table == "customers" and err.value.missing == ["email"]


def test_compaction_keeps_the_current_state(spark, sf_small):
    feed = read_table(spark, sf_small, "order_feed")
    expected = _rows(keep_last(feed.where(F.col("order_id").isNotNull()), "order_id", LOAD_ORDER)
                     .select(*incremental.FEED_COLUMNS))
    month = F.month("ingested_at")
    store = incremental.LatestRowStore(spark, _fresh("compact"))
    store.merge(feed.where(month <= 6))
    store.merge(feed.where(month > 9))
    assert store.compact() > 0
    # After compaction only the base and newer parts are read.
    assert store.merge(feed.where((month > 6) & (month <= 9))) > 0
    assert store.merge(feed.where(month > 9)) == 0
    assert _rows(store.current()) == expected
    store.compact()
    assert _rows(store.current()) == expected
