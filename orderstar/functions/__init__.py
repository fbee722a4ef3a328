"""Column expressions: text, dates, money and business rules."""

from orderstar.functions.dates import date_parts, parse_date, resolve_as_of, tenure
from orderstar.functions.money import (
    cents_to_amount, div_round_half_away, mean_cents_to_amount, round2_even, share_pct,
    sum_cents, to_cents,
)
from orderstar.functions.rules import (
    age_group, clip_range, digits_key, discount_amount, invalidate_email, margin_pct,
    price_tier, valid_email,
)
from orderstar.functions.text import normalize_title, strip_text, title_case

__all__ = [
    "age_group", "cents_to_amount", "clip_range", "date_parts", "digits_key",
    "discount_amount", "div_round_half_away", "invalidate_email", "margin_pct",
    "mean_cents_to_amount", "normalize_title", "parse_date", "price_tier", "resolve_as_of",
    "round2_even", "share_pct", "strip_text", "sum_cents", "tenure", "title_case", "to_cents",
    "valid_email",
]
