"""Dropped CSV files held as text lines: header checks and parsing into typed rows.

The input has one row per line of a dropped file: ``file_name``, ``line_no`` (1 is the
header) and ``line``. Headers vary between files (columns reordered, optional ones
missing, extra ones added), so fields bind to columns by header name. Parsing is pure
column expressions: a regular expression splits a record on commas outside double
quotes, and ``array_position`` on the file's header finds each wanted column. The
header of each file is joined to its records on ``file_name``; adaptive execution
broadcasts that one-row-per-file table while it is small, and a file holding a large
share of all lines is salted when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import broadcastable, hot_keys, salted_join
from orderstar.schemas import MISSING_TOKENS, ORDER_COLUMNS, ORDER_TYPES, REQUIRED_COLUMNS

# A comma and a CSV field: double-quoted stretches (inner quotes doubled) and plain ones in any
# order; a quote that nothing closes is plain. The quantifiers give nothing back, so long
# stretches need no stack.
CSV_FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"|[^",]++|")*+)'
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def file_kind(file_name: Column | str = "file_name") -> Column:
    """The part of the file name before the first underscore."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "_", 1)


def headers(landing: DataFrame) -> DataFrame:
    """One row per file: file_name, kind and the header split on commas."""
    return landing.where(F.col("line_no") == 1).select(
        "file_name", file_kind().alias("kind"), F.split("line", ",", -1).alias("header"))


def _required_for_kind(kind: Column) -> Column:
    mapping = F.create_map(*[x for k, cols in REQUIRED_COLUMNS.items()
                             for x in (F.lit(k), F.array(*[F.lit(c) for c in cols]))])
    return F.element_at(mapping, kind)


def schema_check(landing: DataFrame) -> DataFrame:
    """One row per file and required column of its kind: (file_name, column_name, present)."""
    h = headers(landing)
    return h.select(
        "file_name", "header",
        F.explode(_required_for_kind(F.col("kind"))).alias("column_name"),
    ).select("file_name", "column_name",
             F.array_contains("header", F.col("column_name")).alias("present"))


def failing_files(landing: DataFrame) -> DataFrame:
    """Files lacking a required column, with the missing column names."""
    return (schema_check(landing).where(~F.col("present"))
            .groupBy("file_name")
            .agg(F.array_sort(F.collect_list("column_name")).alias("missing_columns")))


def split_csv_record(line: Column | str) -> Column:
    """Fields of one CSV record; quoted fields lose their quotes and doubled quotes."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f, r'^"|"\z', "")
        return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)

    return F.transform(raw, unquote)


def missing_to_null(value: Column) -> Column:
    """NULL for an empty field or a missing-value token, else the text."""
    return F.when(~value.isin(*MISSING_TOKENS), value)


def field(fields: Column, header: Column, name: str) -> Column:
    """The field under ``name`` in the header; NULL when the header lacks it."""
    idx = F.array_position(header, name)
    return F.when(idx > 0, missing_to_null(F.try_element_at(fields, idx.cast("int"))))


def typed(value: Column, dtype: str) -> Column:
    if dtype == "bigint":
        return F.when(value.rlike(WHOLE_NUMBER_PATTERN), value.try_cast("bigint"))
    if dtype == "double":
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    return value


def parse_records(landing: DataFrame, kind: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """Typed rows of the files of one kind whose header holds every required column."""
    h = headers(landing).where(F.col("kind") == kind)
    required = REQUIRED_COLUMNS[kind]
    ok = h.where(F.forall(F.array(*[F.lit(c) for c in required]),
                          lambda c: F.array_contains(F.col("header"), c)))
    records = landing.where((F.col("line_no") > 1) & (file_kind() == kind))
    file_headers = ok.select("file_name", "header")
    # One file may hold a large share of all lines; salt such files unless the headers
    # are small enough to broadcast.
    partitions = int(landing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = {} if broadcastable(file_headers) else hot_keys(records, "file_name", partitions)
    joined = salted_join(records, file_headers, "file_name", hot, "inner", ["line_no"])
    fields = split_csv_record("line")
    parsed = joined.select("file_name", "line_no", "header", fields.alias("__fields"))
    return parsed.select(
        "file_name", "line_no",
        *[typed(field(F.col("__fields"), F.col("header"), c), types.get(c, "string")).alias(c)
          for c in columns],
    )


def csv_scan_orders(landing: DataFrame) -> DataFrame:
    """Order rows parsed from the dropped order files, bound by header name."""
    return parse_records(landing.where(F.col("file_name").startswith("orders_")), "orders", ORDER_COLUMNS, ORDER_TYPES)
