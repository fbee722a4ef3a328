"""Guarded publication and rejected files, over a small made-up shop."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderstar.plans import audited_refresh, landing_refresh, pipeline
from orderstar.plans.reconciliation import ReconciliationError, report_reconciliation
from orderstar.sources import files
from orderstar.sources.tables import read_raw


def test_reports_are_published_only_when_checks_agree(spark, sf_small, tmp_path):
    raw, out = read_raw(spark, sf_small), str(tmp_path)
    first = audited_refresh.audited_refresh(raw, out, "2024-05-01")
    assert first.where("stage = 'publish'").count() == 10
    published = audited_refresh.published_reports(spark, out)

    def failing(*star):
        return report_reconciliation(*star).withColumn("ok", F.col("check_name") != "channel_revenue")

    with pytest.raises(ReconciliationError, match="channel_revenue"):
        audited_refresh.audited_refresh(raw, out, "2024-05-02", check=failing)
    assert audited_refresh.published_reports(spark, out) == published
    records = spark.read.parquet(f"{out}/records")
    failed = records.where("run_date = '2024-05-02'")
    assert failed.where("stage = 'publish'").isEmpty()
    assert [r["subject"] for r in failed.where("stage = 'check' and value = 0").collect()] == ["channel_revenue"]
    assert records.where("run_date = '2024-05-01' and stage = 'publish'").count() == 10


def test_unusable_files_are_set_aside(spark, tmp_path):
    files = {
        "customers_1.csv": ["email,customer_id,name,city,segment,signup_date", "a@mail.com,C1,Ann,ulm,Home,2023-01-01"],
        "customers_2.csv": ["customer_id,name,email,city,segment,signup_date", "C1,Other,,,,", "C2,Bo,,,,"],
        "products_1.csv": ["product_id,product_name,category,cost_price,sell_price", "P1,Pen,Office,1,2", "P2,Cup,Home,1,0"],
        "orders_1.csv": ["order_id,customer_id,product_id,order_date,quantity,revenue,status", 'O1,C1,P1,2024-01-05,1,2,"delivered"'],
        "orders_2.csv": ["order_id,customer_id,product_id,order_date,quantity,revenue", "O2,C1,P1,2024-01-05,1,2"],
        "notes_1.csv": ["text", "hello"],
    }
    lines = [(name, n + 1, line) for name, content in files.items() for n, line in enumerate(content)]
    lines.append(("orders_3.csv", 2, "O3,C1,P1,2024-01-05,1,2,Delivered"))  # no header
    lines = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    out = str(tmp_path)
    result = landing_refresh.landing_refresh(lines, out, "2024-06-01")
    assert sorted(map(tuple, result.collect())) == [
        ("customers_1.csv", "customers", False, 1, 1), ("customers_2.csv", "customers", False, 2, 1),
        ("notes_1.csv", "notes", True, 1, 0), ("orders_1.csv", "orders", False, 1, 1), ("orders_2.csv", "orders", True, 1, 0),
        ("orders_3.csv", "orders", True, 1, 0), ("products_1.csv", "products", False, 2, 1)]
    rejected = spark.read.parquet(f"{out}/rejected").where("line_no = 2")
    assert {r["file_name"]: r["missing_columns"] for r in rejected.collect()}["orders_2.csv"] == ["status"]
    fact = spark.read.parquet(f"{out}/warehouse/fact_orders").first()
    assert (fact["order_id"], fact["status"], fact["category"]) == ("O1", "Delivered", "Office")
    assert spark.read.parquet(f"{out}/warehouse/dim_customers").where("customer_id = 'C1'").first()["name"] == "Ann"


def test_stored_orders_are_not_stored_again(spark, sf_small, tmp_path):
    raw = read_raw(spark, sf_small)
    cleaned = pipeline.clean_all(raw)
    stored, counts = pipeline.refresh_star(raw, str(tmp_path), "2026-01-01", cleaned)
    assert counts["orders_clean"] == cleaned.orders.count() > 0
    assert stored["fact_orders"].select("order_id").distinct().count() == cleaned.orders.select("order_id").distinct().count()
    assert sorted(p.name for p in (tmp_path / "staging").iterdir()) == ["customers_clean", "products_clean"]


def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(setting))), write(self, path)))
    rows = spark.range(1_000).selectExpr("id", "nullif(id % 130, 7) AS part")
    assert files.write_parquet(rows, f"{tmp_path}/parts", ["part"]) == 1_000
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/parts").select("id", F.col("part").cast("long")).collect())) == sorted(map(str, rows.collect()))
