"""Text normalisation as column expressions.

Both rules follow Python's ``str.strip`` and ``str.title``: white space is any Unicode
space, and a letter is upper-cased whenever it follows a character that has no case
(so ``navi-tarsa`` becomes ``Navi-Tarsa`` and ``o'rell`` becomes ``O'Rell``). Spark's
``trim`` only removes spaces and ``initcap`` only capitalises after a space, so neither
is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: ASCII white space, Unicode separators (no-break space, em space, line
# and paragraph separators ...), the C0 information separators and NEL.
WHITESPACE_CLASS = r"[\s\p{Z}\x1C-\x1F\x85]"
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Cased characters: upper-case, lower-case and title-case letters.
CASED_CLASS = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"
UNCASED_CLASS = r"[^\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"
TITLE_RUNS_PATTERN = f"{CASED_CLASS}+|{UNCASED_CLASS}+"

# Text that title-casing leaves unchanged: ASCII words, each capitalised, single spaces.
ALREADY_TITLE_PATTERN = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space; case and inner spaces are untouched."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, STRIP_PATTERN, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of cased letters and lower-case the rest."""
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(TITLE_RUNS_PATTERN), 0)

    def fix(run: Column) -> Column:
        return F.when(
            run.rlike("^" + CASED_CLASS),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run)

    return F.array_join(F.transform(runs, fix), "")


def normalize_title(col: Column | str) -> Column:
    """Strip, then title-case.

    Most values are already clean; those skip the per-run array transform, which is
    the costly part of the rule.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ALREADY_TITLE_PATTERN), c).otherwise(title_case(strip_text(c)))
