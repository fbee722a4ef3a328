"""Large tables are not sorted or shuffled as a whole to find the rows that share a key."""

import os
import tempfile

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderstar.operators import cleaning, quality
from orderstar.operators.dedup import keep_first, keep_last, keep_last_of_stored, split_repeated
from orderstar.plans import incremental
from orderstar.schemas import LOAD_ORDER
from orderstar.streaming import orders as orders_stream


def _feed(spark, ids=2000, again=50):
    """Order rows made up for these tests: ``ids`` orders, of which ``again`` come twice, and two rows without id."""
    n = F.col("id")
    order = F.when(n < ids, n).when(n < ids + again, n - ids)
    values = {"order_id": F.concat(F.lit("O"), order.cast("string")), "order_date": F.lit("2024-03-01"), "quantity": n,
              "discount": F.lit(0.1), "revenue": n / 4, "batch_file": F.lit("orders.csv"), "line_no": n,
              "ingested_at": F.timestamp_seconds(1_700_000_000 + n).cast("timestamp_ntz")}
    return spark.range(ids + again + 2).select(*[values.get(c, F.lit("x")).alias(c) for c in incremental.FEED_COLUMNS])


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_keeps_no_entry_per_order_in_executors(spark):
    base, feed = tempfile.mkdtemp(prefix="test-order-log-"), _feed(spark)
    orders_stream.write_drop_files(feed, f"{base}/source")
    stream = orders_stream.feed_stream(spark, f"{base}/source")
    orders_stream.start_order_state(stream, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    assert os.path.isdir(f"{base}/checkpoint/commits") and not os.path.exists(f"{base}/checkpoint/state")
    state, known = orders_stream.read_order_state(spark, f"{base}/log"), feed.where("order_id IS NOT NULL")
    _same(orders_stream.first_rows(state), keep_first(known, "order_id", LOAD_ORDER))
    _same(state.select("latest.line_no"), keep_last(known, "order_id", LOAD_ORDER).select("line_no"))


def test_quarantine_writes_without_sorting_rows_by_folder(spark, monkeypatch):
    def sorts(*_):
        raise AssertionError("a write into several folders sorts all rows first")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    feed = _feed(spark)
    valid, quarantined = quality.write_split(feed, tempfile.mkdtemp(prefix="test-split-") + "/checked")
    _same(valid, feed.where("order_id IS NOT NULL"))
    assert [r["reason"] for r in quarantined.collect()] == ["missing order_id"] * 2


def test_duplicates_are_sought_among_repeated_ids_only(spark):
    found = quality.duplicate_conflicts(_feed(spark))
    assert found.count() == 50
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_only_rows_with_repeated_keys_are_compared(spark):
    feed = _feed(spark)
    alone, repeated = split_repeated(feed, ["order_id"])
    assert alone.count() + repeated.count() == feed.count()
    # Two rows for each of 50 orders and for the missing id, and hardly any other.
    assert 102 <= repeated.count() < 130
    assert alone.groupBy("order_id").count().where("count > 1").isEmpty()
    _same(cleaning.dedup_orders(feed), keep_first(feed, "order_id", LOAD_ORDER))
    _same(keep_last_of_stored(feed, "order_id", LOAD_ORDER), keep_last(feed, "order_id", LOAD_ORDER))
