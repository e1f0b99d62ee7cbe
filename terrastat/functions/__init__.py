"""Column expressions used throughout the library.

All of them are Spark built-ins, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented lower-case letters and their plain forms, one character each; the
# two ligatures are replaced separately because they expand to two letters.
ACCENTED = "àâäçéèêëîïôöùûü"
PLAIN = "aaaceeeeiioouuu"
LIGATURES = (("œ", "oe"), ("æ", "ae"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_field(date: Column | str, position: int) -> Column:
    """Integer value of the ``position``-th '-'-separated field of a date text.

    Null when the date is null, has too few fields, or the field is not a whole
    number.  Only the field is read, so '15-06-2017' has 6 as its second field.
    """
    text = _col(date).cast("string")
    return F.split_part(text, F.lit("-"), F.lit(position)).try_cast("int")


def sale_month(date: Column | str) -> Column:
    """Month of a sale: the second '-'-separated field of its date text."""
    return date_field(date, 2)


def date_year(date: Column | str) -> Column:
    """Year written in a sale's date: the first '-'-separated field."""
    return date_field(date, 1)


def section_code(parcel: Column | str) -> Column:
    """Cadastral section: the first 10 characters of the parcel id."""
    return F.substring(_col(parcel), 1, 10)


def finite_or_null(value: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and infinities)."""
    v = _col(value)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def price_per_m2(price: Column | str, area: Column | str) -> Column:
    """Price divided by area; null for a null operand, a zero area or a non-finite result."""
    return finite_or_null(F.try_divide(_col(price), _col(area)))


def round_half_even(value: Column | str) -> Column:
    """Round to a whole number, halves to even (2500.5 -> 2500, 2501.5 -> 2502)."""
    return F.bround(_col(value), 0)


def label_slug(label: Column | str) -> Column:
    """Column-name slug of a type label: first word, lower-cased, accents removed."""
    first_word = F.substring_index(_col(label), " ", 1)
    slug = F.translate(F.lower(first_word), ACCENTED, PLAIN)
    for ligature, plain in LIGATURES:
        slug = F.replace(slug, F.lit(ligature), F.lit(plain))
    return slug


def period_label(year: Column | str, month: Column | str) -> Column:
    """Zero-padded period label 'YYYY-MM'."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def in_report_period(month: Column | str) -> Column:
    """True when the month can hold a report period (1 to 12)."""
    return _col(month).between(1, 12)


def is_blank(text: Column | str) -> Column:
    """True for a non-null text that is empty or only white space."""
    return _col(text).rlike(r"(?U)^\s*$")
