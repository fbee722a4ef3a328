"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = "[ \\t-\\r]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used.

    Written inside a lambda, an expression would be computed again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: what spaces and the characters 9 to 13 separate."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers, 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
