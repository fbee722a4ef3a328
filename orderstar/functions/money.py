"""Money arithmetic that does not depend on partitioning.

Report figures are summed as whole cents in 64-bit integers and divided by 100 only at
the end, so a total is the same however rows are spread over tasks. Two rounding rules
are in use:

* column values (margins, discount amounts, deltas) round half to even at two decimals:
  scale by 100, ``rint``, divide by 100, and write -0.0 as 0.0;
* report means and shares round half away from zero, computed in integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(c: Column) -> Column:
    """Write -0.0 as 0.0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round2_even(c: Column | str) -> Column:
    """Round to two decimals, ties to even, as ``rint(x * 100) / 100``."""
    return no_negative_zero(F.rint(_col(c) * 100) / 100)


def to_cents(c: Column | str) -> Column:
    """An amount with two decimals as a whole number of cents."""
    return F.round(_col(c) * 100).cast("bigint")


def sum_cents(c: Column | str) -> Column:
    """Aggregate: exact total in cents; NULL when no value is non-NULL."""
    return F.sum(to_cents(c))


def cents_to_amount(cents: Column | str) -> Column:
    """Whole cents back to a two-decimal amount."""
    return _col(cents).cast("double") / 100


def div_round_half_away(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded to the nearest integer, halves away from zero; NULL if den is 0."""
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    # floor((2|n| + |d|) / (2|d|)) in exact decimal arithmetic: subtract the remainder so
    # the division is exact and no digit is lost to the quotient's scale.
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    q = ((a - a % b) / b).cast("bigint")
    sign = (F.signum(n) * F.signum(d)).cast("bigint")
    return F.when(d != 0, q * sign)


def mean_cents_to_amount(total_cents: Column | str, count: Column | str) -> Column:
    """Exact mean of cents values rounded half away from zero, as a two-decimal amount."""
    return cents_to_amount(div_round_half_away(total_cents, count))


def share_pct(part_cents: Column | str, total_cents: Column | str) -> Column:
    """100 * part / total rounded half away from zero at two decimals; NULL if total is 0 or NULL."""
    scaled = _col(part_cents).cast("decimal(38,0)") * 10000
    return div_round_half_away(scaled, total_cents).cast("double") / 100
