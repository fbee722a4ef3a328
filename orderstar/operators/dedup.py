"""Keyed deduplication that keeps the first (or last) row in a given order.

``row_number() == 1`` over a window partitioned by the key lets Spark plan a partial
``WindowGroupLimit`` on the map side, so each task forwards at most one row per key to
the shuffle. A key holding a third of all rows (a hot id, or NULL, which forms one
group) therefore costs one row per task, not a third of the data in one task.

Wide tables in which many keys stand on one row only need not be sorted or shuffled as a
whole: ``split_repeated`` sets those rows apart by a pass over the keys alone, and
``keep_first_of_stored`` and ``keep_last_of_stored`` compare only the others. They read
their input three times, so it should be a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_rank"
# Words of 64 bits that mark repeated keys. Their number bounds what is broadcast.
_WORDS = 1 << 21


def _order_cols(order_by: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = []
    for c in order_by:
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return cols


def _partition(keys: list[str]) -> list[Column]:
    return [F.xxhash64(*keys), *[F.col(k) for k in keys]]


def keep_first(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first in ``order_by`` order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*_partition(keys)).orderBy(*_order_cols(order_by, descending=False))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def keep_last(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the last in ``order_by`` order."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*_partition(keys)).orderBy(*_order_cols(order_by, descending=True))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _word(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(_WORDS))


def _bit(key_hash: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key_hash, 58).cast("int"))


def key_marks(keys: DataFrame) -> DataFrame:
    """A bounded table of bits, ``word`` and ``bits``, in which each key's bit is set. ``keys``
    has only key columns."""
    key_hash = F.xxhash64(*keys.columns)
    return keys.groupBy(_word(key_hash).alias("word")).agg(F.bit_or(_bit(key_hash)).alias("bits"))


def repeated_marks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Marks, as in ``key_marks``, of the keys on more than one row. Only hashes are shuffled."""
    hashes = df.select(F.xxhash64(*keys).alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashes.groupBy(_word(F.col("h")).alias("word")).agg(F.bit_or(_bit(F.col("h"))).alias("bits"))


def split_marked(df: DataFrame, keys: Sequence[str], marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is not marked for certain, and all others: those with marked keys and a
    few that share their bits. No row of ``df`` is shuffled."""
    key_hash = F.xxhash64(*[F.col(k) for k in keys])
    marks = F.broadcast(marks.select(F.col("word").alias("__word"), F.col("bits").alias("__bits")))
    joined = df.join(marks, _word(key_hash) == F.col("__word"), "left")
    marked = F.coalesce(F.col("__bits").bitwiseAND(_bit(key_hash)) != 0, F.lit(False))
    return joined.where(~marked).select(*df.columns), joined.where(marked).select(*df.columns)


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their key, and all others (with a few of the former)."""
    return split_marked(df, keys, repeated_marks(df, keys))


def keep_first_of_stored(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """``keep_first`` for a stored table: only rows with repeated keys are sorted and shuffled."""
    alone, repeated = split_repeated(df, [keys] if isinstance(keys, str) else list(keys))
    return alone.unionByName(keep_first(repeated, keys, order_by))


def keep_last_of_stored(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """``keep_last`` for a stored table: only rows with repeated keys are sorted and shuffled."""
    alone, repeated = split_repeated(df, [keys] if isinstance(keys, str) else list(keys))
    return alone.unionByName(keep_last(repeated, keys, order_by))
