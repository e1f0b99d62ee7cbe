"""Raw yearly CSV files read line by line, by header name.

The yearly files differ in column order and carry extra columns, so an explicit
schema (which binds by position) or one header for many files would silently
mix columns.  Instead every line is kept as text with its file and line number
(``file_path``, ``line_no``, ``line``), each file's line 1 is its header, and
fields are bound to columns by the header's names.

Parsing stays inside the JVM: a line is cut into fields by one regular
expression that accounts for every character, header positions are found with
``array_position``, and fields are cast by type.  The header lines are stored as a
small table first, so the planner knows their size and sends them to the lines
instead of shuffling the lines by file.

A line is accepted when it is not blank, differs from its file's header, has no
unclosed quote, has as many fields as the header and every number field is a
null token or a plain decimal number.  Otherwise it is quarantined with the
first reason that applies.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions import is_blank
from terrastat.session import spread, staged
from terrastat.schema import CSV_COLUMNS, CSV_NUMBER_COLUMNS, NULL_TOKENS, REQUIRED_CSV_COLUMNS
from terrastat.sources.text import numbered_lines

# One field with the comma before it (a comma is put in front of the line): a field
# in quotes (doubled quotes inside) with any text after the closing quote, a quoted
# field that never closes, or a run of non-commas, in which a quote is plain text.
# Possessive quantifiers keep the scan linear.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|"(?:[^"]++|"")*+\z|[^,]*+)'
_CLOSED = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'
_DECIMAL = r"^-?[0-9]+(\.[0-9]*)?$"
_YEAR = r"full_([0-9]{4})"

TYPED_COLUMNS = ("file_path", "line_no", "source_year") + tuple(name for name, _ in CSV_COLUMNS)
QUARANTINE_COLUMNS = ("file_path", "line_no", "reason", "line")


def file_year(path: Column | str) -> Column:
    """The file year: the four digits after 'full_' in the file path."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, _YEAR, 1).try_cast("int")


def split_header(line: Column) -> Column:
    """Header names: line 1 split on commas."""
    return F.split(line, ",", -1)


def raw_fields(line: Column) -> Column:
    """Fields of a data line with their quotes: commas outside quotes separate."""
    plain = ~line.contains('"')
    return F.when(plain, F.split(line, ",", -1)).otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1))


def unclosed(field: Column) -> Column:
    """True for a raw field whose opening quote has no closing one."""
    return field.startswith('"') & ~field.rlike(_CLOSED)


def split_fields(line: Column) -> Column:
    """Fields of a data line without their quotes.

    A doubled quote inside quotes is one quote; text after a closing quote is kept.
    """

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(field, _CLOSED, 1), '""', '"')
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _CLOSED, 2))).otherwise(field)

    return F.transform(raw_fields(line), unquote)


def null_token(field: Column) -> Column:
    """The field, or null when it is one of the missing-value tokens."""
    return F.when(~field.isin(list(NULL_TOKENS)), field)


def _field(fields: Column, header: Column, name: str) -> Column:
    position = F.array_position(header, F.lit(name))
    return F.when(position > 0, F.try_element_at(fields, position.cast("int")))


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header line to its other lines."""
    headers = staged(lines.where(F.col("line_no") == 1).select("file_path", F.col("line").alias("_header_line")), "headers")
    body = lines.where(F.col("line_no") != 1)
    return body.join(headers, "file_path", "left")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers: typed, or with the reason for its rejection.

    Columns: ``TYPED_COLUMNS`` (null fields in a rejected line), ``reason`` (null for
    an accepted line) and ``line`` (its text).
    """
    df = with_headers(spread(lines)).select(
        "file_path", "line_no", "line", "_header_line", split_header(F.col("_header_line")).alias("_header"), split_fields(F.col("line")).alias("_fields")
    )
    # Parse once per line: the columns below are produced by a one-row
    # generator, so filters on them (the reason, or later the month) stay
    # above it instead of being pushed down with the parsing inlined into them.
    bad_number = F.lit(False)
    for name in CSV_NUMBER_COLUMNS:
        value = null_token(_field(F.col("_fields"), F.col("_header"), name))
        bad_number = bad_number | (value.isNotNull() & ~value.rlike(_DECIMAL))
    line = F.col("line")
    reason = (
        F.when(is_blank(line), "blank")
        .when(line == F.col("_header_line"), "header")
        .when(line.contains('"') & F.exists(raw_fields(line), unclosed), "unclosed_quote")
        .when(F.size("_fields") != F.size("_header"), "field_count")
        .when(bad_number, "bad_number")
    )
    parsed = F.struct("file_path", "line_no", "line", "_header", "_fields", reason.alias("reason"))
    # Each column's header position is found first, in its own step, so the typed
    # fields are plain array lookups.
    placed = df.select(F.inline(F.array(parsed))).select(
        "file_path",
        "line_no",
        "line",
        "reason",
        F.when(F.col("reason").isNull(), F.col("_fields")).alias("_fields"),
        *[F.array_position(F.col("_header"), F.lit(name)).cast("int").alias(f"_p{i}") for i, (name, _) in enumerate(CSV_COLUMNS)],
    )
    cols = []
    for i, (name, kind) in enumerate(CSV_COLUMNS):
        p = F.col(f"_p{i}")
        value = null_token(F.when(p > 0, F.try_element_at(F.col("_fields"), p)))
        if kind == "double":
            value = value.try_cast("double")
        elif kind == "int":
            value = value.try_cast("double").try_cast("int")
        cols.append(value.alias(name))
    return placed.select("file_path", "line_no", file_year("file_path").alias("source_year"), *cols, "reason", "line")


def typed_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed transfer rows."""
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines with their reason and original text."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def schema_check(lines: DataFrame, required: Iterable[str] = REQUIRED_CSV_COLUMNS) -> DataFrame:
    """Per file: header width, required columns it lacks (sorted) and extra columns (in order)."""
    req = F.array(*[F.lit(c) for c in required])
    headers = lines.where(F.col("line_no") == 1).select("file_path", split_header(F.col("line")).alias("_h"))
    missing = F.array_sort(F.filter(req, lambda c: ~F.array_contains(F.col("_h"), c)))
    extra = F.filter(F.col("_h"), lambda c: ~F.array_contains(req, c))
    return headers.select(
        "file_path",
        file_year("file_path").alias("source_year"),
        F.size("_h").alias("n_columns"),
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (F.size(missing) == 0).alias("ok"),
    )


def file_order(typed: DataFrame) -> Column:
    """Order of rows within a file year: file path, then line number."""
    return F.struct(F.col("file_path"), F.col("line_no"))


def read_csv_lines(spark: SparkSession, root: str, pattern: str = "full_*/*.csv") -> DataFrame:
    """Lines of the raw CSV files below ``root``, as (``file_path``, ``line_no``,
    ``line``) with the path relative to ``root`` (``full_2019/chunk-000.csv``)."""
    lines = numbered_lines(spark, f"{root.rstrip('/')}/{pattern}")
    relative = F.regexp_extract(F.col("file"), r"(full_[^/]+/[^/]+)$", 1)
    return lines.select(relative.alias("file_path"), "line_no", "line")
