"""Hot keys: a key holding a third of all rows must not end up in one task."""

from pyspark.sql import functions as F

from orderstar.operators import star
from orderstar.operators.dedup import keep_first
from orderstar.schemas import CLEAN_ORDER_COLUMNS
from orderstar.sources.files import stage_table


def _skewed_orders(spark, n=60_000):
    # Made-up orders: every third row is for product P1 and customer C1.
    return (spark.range(n)
            .select(F.format_string("O%09d", "id").alias("order_id"),
                    F.when(F.col("id") % 3 == 0, "C1")
                    .otherwise(F.format_string("C%d", F.col("id") % 997 + 2)).alias("customer_id"),
                    F.when(F.col("id") % 3 == 0, "P1")
                    .otherwise(F.format_string("P%d", F.col("id") % 991 + 2)).alias("product_id"),
                    (F.col("id") % 7).cast("double").alias("revenue")))


def test_hot_product_join_keeps_every_row(spark):
    orders = _skewed_orders(spark)
    products = (spark.range(2, 993).select(F.format_string("P%d", "id").alias("product_id"),
                                        F.lit("Cat").alias("category"), F.lit("Budget").alias("price_tier"))
                .unionByName(spark.createDataFrame([("P1", "Hot", "Luxury")],
                                                   "product_id string, category string, price_tier string")))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = star.enrich_product(orders, products)
        # As in the reports, the join feeds an aggregation on another key.
        per_customer = joined.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        rows = {r["customer_id"]: r["n"] for r in per_customer.collect()}
        assert rows["C1"] == orders.where(F.col("customer_id") == "C1").count()
        assert sum(rows.values()) == orders.count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_key_dedup_sends_one_row_per_task(spark):
    orders = _skewed_orders(spark).withColumn("order_id", F.when(F.col("product_id") == "P1", "O-HOT")
                                              .otherwise(F.col("order_id")))
    orders = orders.withColumn("seq", F.monotonically_increasing_id()).repartition(6)
    kept = keep_first(orders, "order_id", ["seq"])
    assert kept.where(F.col("order_id") == "O-HOT").count() == 1
    # The map side keeps at most one row per key and task before the shuffle.
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_salted_join_equals_the_plain_join(spark):
    from orderstar.operators.joins import hot_keys, salted_join
    orders = _skewed_orders(spark, 30_000)
    # Made-up catalogue with the hot product listed twice and one unknown product.
    products = (spark.range(2, 993).select(F.format_string("P%d", "id").alias("product_id"),
                                            F.lit("Cat").alias("category"), F.lit("B").alias("price_tier"))
                .unionByName(spark.createDataFrame([("P1", "Hot", "L"), ("P1", "Hot2", "L")],
                                                   "product_id string, category string, price_tier string")))
    orders = orders.unionByName(spark.createDataFrame([("O-X", "C9", None, 1.0)],
                                                      "order_id string, customer_id string, product_id string, revenue double"))
    hot = hot_keys(orders, "product_id", 8)
    assert set(hot) == {"P1"} and hot["P1"] > 1
    salted = salted_join(orders, products, "product_id", hot, "left", ["order_id"])
    plain = orders.join(products, "product_id", "left")
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=key) == \
        sorted(map(tuple, plain.collect()), key=key)


def test_fact_uses_salted_joins_when_dimensions_are_not_broadcast(spark, sf_small):
    from orderstar.operators import cleaning
    from orderstar.sources.tables import read_table
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        feed = read_table(spark, sf_small, "order_feed")
        orders = cleaning.clean_orders(feed, flag_outliers=False)
        dc = star.dim_customers(cleaning.clean_customers(read_table(spark, sf_small, "customers")), "2026-01-01")
        dp = star.dim_products(cleaning.clean_products(read_table(spark, sf_small, "products")))
        hot_p, hot_c = star.join_hot_keys(feed, dc, dp)
        assert "P0000007" in hot_p
        salted = star.fact_orders(orders, dc, dp, hot_p, hot_c)
        plain = star.fact_orders(orders, dc, dp)
        key = lambda r: tuple("" if v is None else str(v) for v in r)
        assert sorted(map(tuple, salted.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_orders_move_once_for_large_dimensions_and_are_not_sorted(spark):
    # Made-up orders, customers and catalogue; one product is listed twice, some ids are unknown.
    orders = _skewed_orders(spark, 3_000).withColumns({c: F.lit(None).cast("string") for c in CLEAN_ORDER_COLUMNS if c not in
                                                       ("order_id", "customer_id", "product_id", "revenue", "order_date", "discount")})
    orders = orders.withColumns({"order_date": F.lit("2026-01-02").cast("date"), "discount": F.lit(0.5)})
    customers = spark.range(1, 900).select(F.format_string("C%d", "id").alias("customer_id"), F.lit("Home").alias("segment"))
    products = spark.range(1, 901).select(F.format_string("P%d", F.greatest("id", F.lit(2))).alias("product_id"),
                                          F.lit("Cat").alias("category"), F.format_string("%d", "id").alias("price_tier"))
    sorted_rows = lambda df: sorted(map(str, df.collect()))
    expected = sorted_rows(star.fact_orders(orders, customers, products))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        fact = star.fact_orders(orders, customers, products, *star.join_hot_keys(orders, None, products))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan and "BroadcastHashJoin" in plan
        assert plan.count("Exchange hashpartitioning") == 2
        assert sorted_rows(fact) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_orders_stay_where_they_are_if_the_customers_fit_into_memory(spark, sf_small):
    from orderstar.plans import pipeline
    from orderstar.sources.tables import read_raw
    cleaned = pipeline.clean_all(read_raw(spark, sf_small))
    cleaned.customers = stage_table(cleaned.customers, "customers")
    sorted_rows = lambda df: sorted(map(str, df.collect()))
    expected = sorted_rows(pipeline.transform_all(cleaned, "2026-01-01")["fact_orders"])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        fact = pipeline.transform_all(cleaned, "2026-01-01")["fact_orders"]
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
        assert sorted_rows(fact) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_small_dimensions_need_no_salting(spark, sf_small):
    from orderstar.operators import cleaning
    from orderstar.operators.joins import broadcastable, estimated_bytes
    from orderstar.sources.tables import read_table
    dp = star.dim_products(cleaning.clean_products(read_table(spark, sf_small, "products")))
    assert estimated_bytes(dp) > 0
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        assert broadcastable(dp)
        assert star.join_hot_keys(read_table(spark, sf_small, "order_feed"), dp, dp) == ({}, {})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_salted_repricing_and_orphans_match_the_plain_joins(spark, sf_small):
    from orderstar import queries as q
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    plain = {n: sorted(map(tuple, getattr(q, n)(spark, sf_small).collect()), key=key)
             for n in ["price_orders", "orphan_orders"]}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        from orderstar.operators.joins import hot_keys
        from orderstar.sources.tables import read_table
        assert "P0000007" in hot_keys(read_table(spark, sf_small, "order_feed"), "product_id", 40)
        for name, rows in plain.items():
            assert sorted(map(tuple, getattr(q, name)(spark, sf_small).collect()), key=key) == rows, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_salted_landing_parse_matches_the_plain_one(spark, sf_small):
    from orderstar.sources import landing
    from orderstar.sources.tables import read_table
    lf = read_table(spark, sf_small, "landing_files")
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    plain = sorted(map(tuple, landing.csv_scan_orders(lf).collect()), key=key)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        salted = sorted(map(tuple, landing.csv_scan_orders(lf).collect()), key=key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert salted == plain and len(plain) > 0


def test_customers_are_packed_if_only_that_fits_into_memory(spark, monkeypatch):
    from orderstar.operators import joins
    # Made-up customers, one listed twice and one without an id; some orders have other ids or none.
    customers = spark.createDataFrame([(f"C{max(n, 2)}", f"S{n}" if n % 5 else None) for n in range(1, 900)] + [(None, "S")], "customer_id string, segment string")
    orders = spark.range(3_000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 7 > 0, F.format_string("C%d", F.col("id") % 1_000)).alias("customer_id"))
    sorted_rows = lambda df: sorted(map(str, df.select("order_id", "customer_id", "segment").collect()))
    expected = sorted_rows(star.enrich_segment(orders, customers))
    monkeypatch.setattr(joins, "_PACKED_ROWS", 100)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        memory = joins._parse_bytes(spark.sparkContext.getConf().get("spark.driver.memory", "1g"))
        for row_bytes, form in ((160, "rows"), (100, "packed"), (60, None)):
            monkeypatch.setattr(joins, "_MEMORY_SHARE", memory // (900 * row_bytes))
            assert joins.memory_form(customers) == form
        joined = star.enrich_segment(orders, customers, in_memory="packed")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
        assert sorted_rows(joined) == expected and len(expected) > 3_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
