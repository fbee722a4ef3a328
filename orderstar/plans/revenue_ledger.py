"""Monthly delivered revenue kept up to date from new drop files alone.

The ledger holds, for every order, what its latest row adds to which month. A new file's rows
replace that, so its changes per month are what the new rows add less what the old ones had
added: a returned order takes its revenue back. Monthly totals are the sum of all changes.

Many files are counted in one run, each with changes of its own. A run writes its parts
side by side and its list of files last; parts without one do not count, so a run that stops
midway is repeated as a whole. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date
from orderstar.functions.money import cents_to_amount, to_cents
from orderstar.functions.text import normalize_title
from orderstar.operators.star import DELIVERED
from orderstar.plans.incremental import PartStore, new_run, next_files
from orderstar.schemas import LOAD_ORDER
from orderstar.sources import files

FILE = "struct<first_arrival: timestamp_ntz, batch_file: string>"
LATEST = "struct<ingested_at: timestamp_ntz, batch_file: string, line_no: bigint, year_month: string, cents: bigint>"


class RevenueLedger(PartStore):
    """Stored monthly revenue with the changes that each drop file made."""

    KINDS = {"orders": f"order_id string, latest {LATEST}", "changes": "batch_file string, year_month string, orders bigint, cents bigint",
             "months": "year_month string, orders bigint, cents bigint", "files": "batch_file string"}

    def _held(self, kind: str, last: bool = False) -> DataFrame:
        runs = sorted(self._runs("files"))
        return self._read(kind, runs[-1:] if last else runs, self.KINDS[kind])

    def changes(self) -> DataFrame:
        """``batch_file``, ``year_month``, ``orders_change`` and ``revenue_change`` of each
        month that a file changed."""
        return self._held("changes").select("batch_file", "year_month", F.col("orders").alias("orders_change"),
                                            cents_to_amount("cents").alias("revenue_change"))

    def monthly_revenue(self) -> DataFrame:
        """``year_month``, ``orders`` and ``revenue`` after all files counted so far."""
        return self._held("months", last=True).select("year_month", "orders", cents_to_amount("cents").alias("revenue"))

    def load(self, feed: DataFrame, max_files: int | None = None) -> int:
        """Count the next ``max_files`` files of ``feed`` by first arrival, or all; files
        counted before are not read again. Returns the number of files counted.

        Orders without id are left out. An order counts under its latest row in load order,
        if that is delivered and has a valid date; missing revenue counts as 0.
        """
        chosen = files.stage_table(next_files(feed, self._held("files"), max_files), "new-files")
        n_files = chosen.count()
        if n_files == 0:
            return 0
        counts = (normalize_title("status") == DELIVERED) & parse_date("order_date").isNotNull()
        latest = F.struct(*LOAD_ORDER, F.when(counts, F.date_format(parse_date("order_date"), "yyyy-MM")).alias("year_month"),
                          F.when(counts, F.coalesce(to_cents("revenue"), F.lit(0))).alias("cents"))
        rows = feed.where("order_id IS NOT NULL").join(chosen, "batch_file").select(
            "order_id", F.struct("first_arrival", "batch_file").alias("file"), latest.alias("latest"))
        rows = files.stage_table(rows.groupBy("order_id", "file").agg(F.max("latest").alias("latest")), "orders-of-files")

        before = self._held("orders").join(rows, "order_id", "left_semi").groupBy("order_id").agg(F.max("latest").alias("latest"))
        known = rows.unionByName(before.select("order_id", F.lit(None).cast(FILE).alias("file"), "latest"))
        by_file = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("file"))
        known = known.select("order_id", "file", F.max("latest").over(by_file).alias("latest"))
        known = known.withColumn("before", F.lag("latest").over(by_file)).where("file IS NOT NULL AND NOT latest <=> before")
        known = files.stage_table(known, "new-versions")

        entry = lambda sign, row: F.struct(row["year_month"].alias("year_month"), F.lit(sign).alias("orders"), (sign * row["cents"]).alias("cents"))
        changes = known.select("file.batch_file", F.inline(F.array(entry(1, F.col("latest")), entry(-1, F.col("before")))))
        changes = changes.where("year_month IS NOT NULL").groupBy("batch_file", "year_month").agg(
            F.sum("orders").cast("long").alias("orders"), F.sum("cents").alias("cents")).where("orders != 0 OR cents != 0")
        run = new_run()
        files.write_parquet(known.groupBy("order_id").agg(F.max("latest").alias("latest")), f"{self.path}/orders/{run}")
        files.write_parquet(changes, f"{self.path}/changes/{run}")
        new_changes = self._read("changes", [run], self.KINDS["changes"]).drop("batch_file")
        months = self._held("months", last=True).unionByName(new_changes).groupBy("year_month").agg(
            F.sum("orders").alias("orders"), F.sum("cents").alias("cents")).where("orders != 0 OR cents != 0")
        files.write_parquet(months, f"{self.path}/months/{run}")
        files.write_parquet(chosen.select("batch_file"), f"{self.path}/files/{run}")
        return n_files
