"""Business rules of the cleaning and star-schema steps, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.money import round2_even

# A valid email: local part of letters or digits of any script, '_', '.', '+' or '-';
# '@'; one domain label of letters, digits, '_' or '-'; '.'; two or more ASCII letters.
# The whole value must match; it is not trimmed first.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_.+\-]+@[\p{L}\p{Nd}_\-]+\.[a-zA-Z]{2,}\z"

# Age bands, closed on the right: (0, 25], (25, 35], (35, 45], (45, 60], (60, 120].
AGE_BAND_EDGES = [0, 25, 35, 45, 60, 120]
AGE_BAND_LABELS = ["18-25", "26-35", "36-45", "46-60", "60+"]

# Price tiers by sell price: below 200, below 1000, below 5000, otherwise (NULL included).
PRICE_TIER_BOUNDS = [(200, "Budget"), (1000, "Mid-Range"), (5000, "Premium")]
PRICE_TIER_TOP = "Luxury"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_email(col: Column | str) -> Column:
    """True when the whole value is a well-formed address; NULL for NULL."""
    return _col(col).rlike(EMAIL_PATTERN)


def invalidate_email(col: Column | str) -> Column:
    """The email when valid, else NULL."""
    c = _col(col)
    return F.when(valid_email(c), c)


def age_group(col: Column | str) -> Column:
    """Age band label; NULL outside (0, 120] and for NULL."""
    c = _col(col)
    expr = None
    for lo, hi, label in zip(AGE_BAND_EDGES[:-1], AGE_BAND_EDGES[1:], AGE_BAND_LABELS):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def price_tier(col: Column | str) -> Column:
    """Price tier label; a NULL price falls through to the top tier."""
    c = _col(col)
    expr = None
    for bound, label in PRICE_TIER_BOUNDS:
        expr = F.when(c < bound, label) if expr is None else expr.when(c < bound, label)
    return expr.otherwise(PRICE_TIER_TOP)


def clip_range(col: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    c = _col(col)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def margin_pct(sell: Column | str, cost: Column | str) -> Column:
    """(sell - cost) / sell * 100 at two decimals, ties to even; NULL if sell is 0 or NULL."""
    s, c = _col(sell), _col(cost)
    return round2_even(F.try_divide(s - c, F.when(s != 0, s)) * 100)


def discount_amount(revenue: Column | str, discount: Column | str) -> Column:
    """revenue / (1 - d) * discount with d the discount clamped to [0, 0.9999]; two decimals.

    A discount of 1 makes the amount about 10,000 times the revenue; the formula keeps
    that behaviour on purpose.
    """
    r, d = _col(revenue), _col(discount)
    return round2_even(r / (1 - clip_range(d, 0.0, 0.9999)) * d)


def digits_key(col: Column | str) -> Column:
    """The number formed by the digits of an id such as ``C0000000042``."""
    return F.regexp_replace(_col(col), "[^0-9]", "").try_cast("decimal(38,0)")
