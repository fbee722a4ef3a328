"""Date parsing and calendar parts as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: exactly four digits, dash, two digits, dash, two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar date; anything else is NULL.

    ``try_to_date`` never raises under ANSI mode; the pattern guard rejects text that the
    parser would be lenient about (surrounding spaces, signs, short fields).
    """
    c = F.col(col) if isinstance(col, str) else col
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, fmt))
    return F.try_to_date(c, fmt)


def date_parts(col: Column | str) -> dict[str, Column]:
    """Calendar year, month, quarter, ISO week, English weekday name and ``yyyy-MM``.

    The ISO week is paired with the calendar year, so 2022-01-01 is year 2022, week 52.
    """
    c = F.col(col) if isinstance(col, str) else col
    return {
        "order_year": F.year(c),
        "order_month": F.month(c),
        "order_quarter": F.quarter(c),
        "order_week": F.weekofyear(c),
        "day_of_week": F.date_format(c, "EEEE"),
        "year_month": F.date_format(c, "yyyy-MM"),
    }


def tenure(signup: Column | str, as_of: dt.date | str) -> dict[str, Column]:
    """Days from signup to ``as_of`` (negative for a later signup) and the signup year."""
    c = F.col(signup) if isinstance(signup, str) else signup
    as_of_col = F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")
    return {
        "tenure_days": F.datediff(as_of_col, c),
        "customer_since_year": F.year(c),
    }


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The run date: the given one, or today's date."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
