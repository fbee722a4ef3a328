"""Visits: a user's events as long as no long pause separates them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.sources.files import stage_table

GAP = dt.timedelta(minutes=30)


def event_sessions(events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """``user_id``, ``started_at``, ``ended_at``, ``events`` and ``purchases`` of each session.

    An event belongs to the session of the user's event before it if it comes at most ``gap``
    later. ``events`` counts different event ids and ``purchases`` those of type 'purchase'.
    Events without user or time are left out. Pauses are looked for within each day of a user
    first, then between the days, so a user with very many events is spread over tasks.
    """
    rows = events.select("event_id", "user_id", "ts", "event_type").dropna(subset=["user_id", "ts"]).withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    starts = F.when(F.col("ts") - F.lag("ts").over(in_day) > F.lit(gap), F.col("ts"))
    rows = stage_table(rows.withColumn("start", starts), "dated-events")

    days = rows.groupBy("user_id", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("start").alias("start"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    pause = F.col("first") - F.lag("last").over(by_day)
    days = days.withColumn("opened", F.when(pause.isNull() | (pause > F.lit(gap)), F.col("first")))
    # The session that a day begins in started then, or with the latest start before that day.
    before = F.max(F.coalesce("start", "opened")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", "day", F.coalesce("opened", before).alias("opened"))

    session = F.coalesce(F.max("start").over(in_day), "opened")
    per_event = rows.join(days, ["user_id", "day"]).select("user_id", "ts", "event_id", "event_type", session.alias("started_at")).groupBy(
        "user_id", "started_at", "event_id").agg(F.max("ts").alias("ts"), F.max(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchase"))
    return per_event.groupBy("user_id", "started_at").agg(
        F.max("ts").alias("ended_at"), F.count("event_id").alias("events"), F.count_if(F.col("purchase") & F.col("event_id").isNotNull()).alias("purchases"))
