"""Customer ids that are likely one person.

People register again with a typing error in their name or a new address. Two ids belong
together when their names are nearly equal and they share an email address or phone number.

One phone number, such as a shop's own, may stand on a large share of all accounts, so the ids
of a contact are never compared pair by pair. Ids with equal name and contact are linked to
the smallest of them, and only different names are compared. With two edits at most, one of
three pieces of the shorter name is part of the longer one, at most two characters from its
place; only names that share such a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.rules import invalidate_email
from orderstar.functions.text import WHITESPACE_CLASS
from orderstar.operators.components import connected_components
from orderstar.operators.joins import broadcastable, hot_keys, salted_join
from orderstar.sources.files import stage_table

MAX_EDITS = 2


def comparable_name(name: Column | str) -> Column:
    """Lower-case name with single spaces; ``Last, First`` becomes ``first last``."""
    c = F.lower(F.col(name) if isinstance(name, str) else name)
    parts = F.split(c, ",", -1)
    c = F.when(F.size(parts) == 2, F.concat_ws(" ", F.get(parts, F.lit(1)), F.get(parts, F.lit(0)))).otherwise(c)
    return F.trim(F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " "))


def contacts() -> Column:
    """The valid email in lower case and the phone's digits, as far as there are any."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    both = F.array(F.concat(F.lit("e"), F.lower(invalidate_email("email"))), F.concat(F.lit("p"), F.when(digits != "", digits)))
    return F.array_compact(both)


def _piece(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the pieces that a name of ``length`` falls into."""
    start, end = (F.floor(length * k / (MAX_EDITS + 1)).cast("int") for k in (i, i + 1))
    return start, end - start


def _own_pieces() -> Column:
    size = F.length("name")
    pieces = []
    for i in range(MAX_EDITS + 1):
        start, length = _piece(size, i)
        pieces.append(F.struct(size.alias("size"), F.lit(i).alias("i"), F.substring("name", start + 1, length).alias("piece")))
    return F.array(*pieces)


def _pieces_of_shorter() -> Column:
    """What the pieces of a name that is as long or up to MAX_EDITS shorter would be, if they
    were taken from this one."""
    pieces = []
    for less in range(MAX_EDITS + 1):
        size = F.length("name") - less
        for i in range(MAX_EDITS + 1):
            start, length = _piece(size, i)
            for shift in range(-MAX_EDITS, MAX_EDITS + 1):
                inside = (size >= 0) & (start + shift >= 0)
                pieces.append(F.when(inside, F.struct(size.alias("size"), F.lit(i).alias("i"), F.substring("name", start + shift + 1, length).alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*pieces)))


def _similar_names(named: DataFrame) -> DataFrame:
    """Links between the first ids of names of a contact that are at most MAX_EDITS apart."""
    several = named.groupBy("contact").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("contact")
    named = stage_table(named.join(several, "contact", "left_semi"), "shared-contacts")
    held = named.select("contact", F.col("name").alias("shorter"), F.col("first_id").alias("a"), F.inline(_own_pieces()))
    asking = named.select("contact", F.col("name").alias("longer"), F.col("first_id").alias("b"), F.inline(_pieces_of_shorter()))
    met = held.join(asking, ["contact", "size", "i", "piece"]).where("shorter != longer")
    return met.where(F.levenshtein("shorter", "longer", MAX_EDITS) >= 0).select("a", "b")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id``, ``person_id`` and ``ids`` of each id whose person has several.

    ``customers`` has ``customer_id``, ``name``, ``email`` and ``phone``, one row per id; ids
    that share an id's rows count once. Names are alike if at most two characters must be
    inserted, deleted or replaced. Invalid emails and phones without digits are no contacts,
    and a missing name is like no other. ``person_id`` is the person's smallest id, ``ids``
    their number; ids are also joined through others.
    """
    rows = customers.select("customer_id", comparable_name("name").alias("name"), F.explode(contacts()).alias("contact")).dropna()
    rows = stage_table(rows.withColumn("named", F.concat_ws("\n", "contact", "name")), "customer-contacts")
    named = stage_table(rows.groupBy("named", "contact", "name").agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id")), "contact-names")
    repeated = named.where("first_id < last_id").select("named", "first_id")
    partitions = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = {} if broadcastable(repeated) else hot_keys(rows, "named", partitions)
    same = salted_join(rows.select("named", "customer_id"), repeated, "named", hot, "inner", ["customer_id"]).select("first_id", "customer_id")
    links = same.toDF("a", "b").unionByName(_similar_names(named)).where("a != b")
    persons = stage_table(connected_components(links), "persons")
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("ids"))
    return persons.join(sizes, "component").select(F.col("id").alias("customer_id"), F.col("component").alias("person_id"), "ids")
