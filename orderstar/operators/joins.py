"""Equi-joins that stay balanced when one key carries a large share of the rows.

A key is hot when it has more rows than an average shuffle partition, so at most
``partitions`` keys can be hot: the hot list is collected to the driver with that
bound. A hot key's rows on the large side are spread over several salts (by a hash of
each row), and the few rows of that key on the other side are repeated once per salt,
so the join's output is unchanged while the key's work is split over tasks. Keys that
are not hot keep salt 0 on both sides. Missing keys match nothing but would meet in one
task all the same, so they can be hot too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"
# Memory of a broadcast row of a few short columns, the same if many rows are packed into one, and
# the share of a process's memory for all.
_ROW_BYTES = 160
_PACKED_ROW_BYTES = 80
_MEMORY_SHARE = 8
_PACKED_ROWS = 1 << 20


def hot_keys(df: DataFrame, key: str, partitions: int) -> dict:
    """Keys with more rows than ``1 / partitions`` of all rows, with the number of salts
    that brings each to about one partition's share (at most ``partitions`` keys)."""
    total = df.count()
    if total == 0:
        return {}
    threshold = total / partitions
    rows = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > threshold).collect())
    return {r[key]: min(partitions, math.ceil(r["n"] / threshold)) for r in rows}


def _salt_counts(hot: dict, key_col: Column) -> Column:
    pairs = [x for k, n in hot.items() if k is not None for x in (F.lit(k), F.lit(int(n)))]
    known = F.coalesce(F.try_element_at(F.create_map(*pairs), key_col), F.lit(1)) if pairs else F.lit(1)
    return F.when(key_col.isNull(), F.lit(hot.get(None, 1))).otherwise(known)


def salted_join(left: DataFrame, right: DataFrame, key: str, hot: dict, how: str = "left",
                spread_by: list[str] | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with hot keys of ``left`` spread over salts.

    ``spread_by`` names the left columns hashed to pick a row's salt (all columns by
    default); any choice gives the same result.
    """
    if not hot:
        return left.join(right, key, how)
    spread = [F.col(c) for c in (spread_by or left.columns)]
    left_salted = left.withColumn(_SALT, F.pmod(F.xxhash64(*spread), _salt_counts(hot, F.col(key))))
    right_salted = right.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), _salt_counts(hot, F.col(key)) - 1)))
    return left_salted.join(right_salted, [key, _SALT], how).drop(_SALT)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size.toString()) if hasattr(size, "toString") else int(size)


def broadcastable(df: DataFrame) -> bool:
    """Whether Spark would broadcast ``df`` by its size estimate."""
    spark = df.sparkSession
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    limit_bytes = _parse_bytes(limit)
    return 0 <= estimated_bytes(df) <= limit_bytes if limit_bytes >= 0 else False


def memory_form(df: DataFrame) -> str | None:
    """The form in which a few short columns of ``df`` fit into an eighth of the memory of the driver
    and of each executor, by the number of rows: "rows", "packed" (see ``packed_join``) or None.
    Always None if broadcast joins are switched off."""
    if broadcastable(df):
        return "rows"
    spark = df.sparkSession
    if _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")) < 0:
        return None
    conf = spark.sparkContext.getConf()
    processes = ["driver"] if spark.sparkContext.master.startswith("local") else ["driver", "executor"]
    memory = min(_parse_bytes(conf.get(f"spark.{p}.memory", "1g")) for p in processes)
    room = memory // _MEMORY_SHARE // max(df.count(), 1)
    return "rows" if room >= _ROW_BYTES else "packed" if room >= _PACKED_ROW_BYTES else None


def fits_in_memory(df: DataFrame) -> bool:
    """Whether a few short columns of ``df`` can be broadcast as they are (see ``memory_form``)."""
    return memory_form(df) == "rows"


def packed_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` with ``right`` broadcast as lists of rows whose keys have
    the same hash. That takes half the memory of single rows; no row of ``left`` moves."""
    hashed = F.pmod(F.xxhash64(key), F.lit(_PACKED_ROWS))
    packed = right.groupBy(hashed.alias("__hash")).agg(F.collect_list(F.struct(*right.columns)).alias("__rows"))
    met = left.withColumn("__hash", hashed).join(F.broadcast(packed), "__hash", "left")
    same = F.filter("__rows", lambda row: row[key] == F.col(key))
    return met.select(*left.columns, F.explode_outer(same).alias("__row")).select(
        *left.columns, *[F.col("__row")[c].alias(c) for c in right.columns if c != key])


def lookup_side(df: DataFrame, in_memory: bool = False) -> DataFrame:
    """``df`` as the small side of a join: broadcast if ``in_memory``, or else held in memory part
    by part, so that the large side is not sorted."""
    if in_memory:
        return F.broadcast(df)
    return df if broadcastable(df) else df.hint("shuffle_hash")


def _parse_bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}
    t = text.strip().lower()
    for suffix in sorted(units, key=len, reverse=True):
        if t.endswith(suffix) and t[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(t[: -len(suffix)]) * units[suffix]
    return int(t)
