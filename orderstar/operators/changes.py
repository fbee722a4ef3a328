"""What differs between two versions of a table.

An id may have several rows, so its rows are compared as a collection: order does not matter,
the number of equal rows does. Rows are reduced to a digest first, and equal ones are counted
on the map side, so ids with very many rows (such as the missing id) are cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.dedup import key_marks, split_marked
from orderstar.sources.files import stage_table


def _digest(*columns: str) -> Column:
    """A hash of values that tells NULL from every value."""
    return F.xxhash64(*columns, *(F.isnull(c) for c in columns))


def _surplus(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key: rows of the old and the new version."""
    return rows.groupBy(*keys).agg(F.count_if(~F.col("new")).alias("old_rows"), F.count_if("new").alias("new_rows"))


def table_changes(old: DataFrame, new: DataFrame, id_column: str) -> DataFrame:
    """One row per id whose rows differ: ``id``, ``change`` ('added', 'removed' or 'changed'),
    ``old_rows``, ``new_rows`` and ``changed_columns``.

    Columns are those of ``old``; ``new`` has them too, with the same types. NULL equals NULL,
    and rows without id belong to one id. ``changed_columns`` names the columns whose values
    differ, in table order, and is NULL for ids that only one version has.
    """
    columns = old.columns
    rows = old.withColumn("new", F.lit(False)).unionByName(new.select(*columns, F.lit(True).alias("new")))
    rows = rows.withColumn("id", F.col(id_column).cast("string"))
    versions = _surplus(rows.select("id", "new", _digest(*columns).alias("digest")), "id", "digest")
    ids = versions.groupBy("id").agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"),
                                     F.max(F.col("old_rows") != F.col("new_rows")).alias("differs"))
    ids = stage_table(ids.where("differs").drop("differs"), "changed-ids")

    # Only ids that both versions have need a look at single columns. Most other rows are set
    # apart before any row moves.
    both = ids.where("old_rows > 0 AND new_rows > 0").select(F.col("id").alias("changed_id"))
    _, possible = split_marked(rows, ["id"], key_marks(both))
    values = F.array(*(F.struct(F.lit(i).alias("place"), _digest(c).alias("digest")) for i, c in enumerate(columns)))
    values = possible.join(both, F.col("id").eqNullSafe(F.col("changed_id")), "left_semi").select("id", "new", F.inline(values))
    places = _surplus(values, "id", "place", "digest").where("old_rows != new_rows").groupBy(F.col("id").alias("changed_id")).agg(
        F.sort_array(F.collect_set("place")).alias("places"))
    names = F.array(*map(F.lit, columns))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return ids.join(places, F.col("id").eqNullSafe(F.col("changed_id")), "left").select(
        "id", change.alias("change"), "old_rows", "new_rows",
        F.when(change == "changed", F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: F.get(names, i))).alias("changed_columns"))
