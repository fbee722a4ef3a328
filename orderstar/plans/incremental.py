"""Incremental loading of order drop files into stored tables.

Both stores are folders of immutable parts. A part is written by one Spark job and
counts only once its commit marker exists, so a run that stops midway leaves nothing
visible and a rerun is safe. Stored rows are never rewritten or removed.

``FirstRowStore`` keeps each order's first row (what the cleaning step keeps). Each run
takes the next unloaded files in order of arrival, keeps the first row per order among
them and appends only orders not stored yet, together with the list of files it loaded.

``LatestRowStore`` keeps each order's latest row. A merge appends only rows that are
newer, in load order, than the stored row of their order; the current state is the
latest row per order over all parts. Re-merging a file appends nothing, and a file
merged out of order cannot overwrite a newer row. ``compact`` writes the current state
as a new base covering every earlier part, so reads stop growing with the number of
merges; earlier parts stay on storage for the owner to expire. Both stores assume one
writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.dedup import keep_first, keep_last_of_stored, key_marks, split_marked
from orderstar.schemas import LOAD_ORDER
from orderstar.sources import files

FEED_SCHEMA = ("order_id string, customer_id string, product_id string, order_date string, "
               "quantity bigint, discount double, revenue double, shipping_city string, "
               "status string, channel string, payment_method string, batch_file string, "
               "line_no bigint, ingested_at timestamp_ntz")
FEED_COLUMNS = [c.split()[0] for c in FEED_SCHEMA.split(", ")]


def _load_key() -> F.Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def new_run() -> str:
    """A part folder name that sorts by creation time."""
    return f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def next_files(feed: DataFrame, loaded: DataFrame, max_files: int | None) -> DataFrame:
    """``batch_file`` and ``first_arrival`` of the next files of ``feed`` that are not among
    the loaded ones, by first arrival, then name (None means all)."""
    pending = (feed.join(loaded, "batch_file", "left_anti")
               .groupBy("batch_file").agg(F.min("ingested_at").alias("first_arrival")))
    return pending if max_files is None else pending.orderBy("first_arrival", "batch_file").limit(max_files)


class PartStore:
    """A folder of committed parts: ``<path>/<kind>/run=<id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self, kind: str) -> list[str]:
        names = files.list_subfolders(self.spark, f"{self.path}/{kind}")
        return [n for n in names if n.startswith("run=")
                and files.is_committed(self.spark, f"{self.path}/{kind}/{n}")]

    def _read(self, kind: str, runs: list[str], schema: str) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{kind}/{r}" for r in runs])


class FirstRowStore(PartStore):
    """Stored order table holding each order's first row in load order."""

    def committed_runs(self) -> list[str]:
        """Runs whose rows and file list are both committed."""
        return sorted(set(self._runs("rows")) & set(self._runs("files")))

    def stored(self) -> DataFrame:
        return self._read("rows", self.committed_runs(), FEED_SCHEMA)

    def loaded_files(self) -> DataFrame:
        return self._read("files", self.committed_runs(), "batch_file string")

    def load(self, feed: DataFrame, max_files: int | None = None) -> dict[str, int]:
        """Load unloaded files (the next ``max_files`` by arrival, or all of them).

        Returns the number of files and rows added.
        """
        chosen = files.stage_table(next_files(feed, self.loaded_files(), max_files).select("batch_file"), "new-files")
        if chosen.isEmpty():
            return {"files": 0, "rows": 0}
        first = keep_first(feed.join(chosen, "batch_file", "left_semi").select(*FEED_COLUMNS), "order_id", LOAD_ORDER)
        stored_ids = self.stored().select(F.col("order_id").alias("__stored_id"))
        new_rows = first.join(stored_ids, first["order_id"].eqNullSafe(stored_ids["__stored_id"]),
                              "left_anti")
        run = new_run()
        rows = files.write_parquet(new_rows, f"{self.path}/rows/{run}")
        return {"files": files.write_parquet(chosen, f"{self.path}/files/{run}"), "rows": rows}

    def load_all(self, feed: DataFrame, files_per_run: int) -> int:
        """Load every file in runs of ``files_per_run``; returns the number of runs."""
        runs = 0
        while self.load(feed, files_per_run)["files"] > 0:
            runs += 1
        return runs


class LatestRowStore(PartStore):
    """Current-state table holding each order's latest row in load order."""

    def _base(self) -> str | None:
        """The newest committed base folder name, if any."""
        bases = files.list_subfolders(self.spark, f"{self.path}/base")
        committed = [b for b in bases if files.is_committed(self.spark, f"{self.path}/base/{b}")]
        return max(committed) if committed else None

    def parts(self) -> DataFrame:
        """The newest base (if any) and every committed part written after it."""
        base = self._base()
        covered = base.split("upto=", 1)[1] if base else ""
        runs = [r for r in self._runs("rows") if r > covered]
        frames = [self._read("rows", runs, FEED_SCHEMA)]
        if base:
            frames.append(self.spark.read.schema(FEED_SCHEMA).parquet(f"{self.path}/base/{base}"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def compact(self) -> int:
        """Write the current state as a new base; returns its row count."""
        runs = self._runs("rows")
        if not runs:
            return 0
        upto = max(runs)
        return files.write_parquet(self.current(), f"{self.path}/base/{new_run()}-upto={upto}")

    def current(self) -> DataFrame:
        """One row per order id: its latest stored row."""
        return keep_last_of_stored(self.parts(), "order_id", LOAD_ORDER)

    def merge(self, rows: DataFrame) -> int:
        """Merge stored order rows; returns the number of rows appended.

        Only the load-order columns of stored rows whose order also arrives now are read
        and reduced to the newest key per order. Incoming rows of other orders are appended
        where they are; only the rest is joined with these keys.
        """
        rows = rows.where(F.col("order_id").isNotNull()).select(*FEED_COLUMNS)
        candidates = keep_last_of_stored(rows, "order_id", LOAD_ORDER)
        stored = (self.parts().select("order_id", _load_key().alias("__key"))
                  .join(rows.select("order_id"), "order_id", "left_semi")
                  .groupBy("order_id").agg(F.max("__key").alias("__key")))
        stored = files.stage_table(stored, "known-orders")
        new, known = split_marked(candidates, ["order_id"], key_marks(stored.select("order_id")))
        joined = known.join(stored.withColumnRenamed("order_id", "__id"), F.col("order_id") == F.col("__id"), "left")
        newer = joined.where(F.col("__id").isNull() | (_load_key() > F.col("__key"))).select(*FEED_COLUMNS)
        return files.write_parquet(new.unionByName(newer), f"{self.path}/rows/{new_run()}")
