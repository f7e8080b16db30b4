"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_INTEGER_SHAPE = r"^-?[0-9]+\z"
_DIGITS_ONLY = r"^[0-9]+\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with empty text turned into null."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def upper_text(c: str | Column) -> Column:
    """Trimmed, upper-cased text; inner spaces are kept."""
    return F.upper(clean_text(c))


def parse_int_text(c: str | Column) -> Column:
    """Integer value of text that is digits with an optional minus, after trimming.

    ``"12.0"``, ``"n/a"`` and values beyond the int range give null.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(_INTEGER_SHAPE), t.try_cast("int"))


def digits_only(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return col(c).rlike(_DIGITS_ONLY)


def parse_us_date(c: str | Column) -> Column:
    """Date of text written exactly as ``MM/dd/yyyy`` naming a real day, else null.

    Unpadded (``3/7/2022``), ISO and impossible (``02/30/2023``) texts give null.
    The text is not trimmed here; callers decide. Once the shape is checked the
    fields are read by position and combined arithmetically, which is much
    cheaper per row than a pattern-based parser.
    """
    t = col(c)
    month = F.substring(t, 1, 2).try_cast("int")
    day = F.substring(t, 4, 2).try_cast("int")
    year = F.substring(t, 7, 4).try_cast("int")
    # Out-of-range parts become null before make_date sees them, so no
    # evaluation order can make it raise.
    first_of_month = F.make_date(
        F.when(year >= 1, year), F.when(month.between(1, 12), month), F.lit(1)
    )
    in_month = F.when(
        day.between(1, F.dayofmonth(F.last_day(first_of_month))), F.date_add(first_of_month, day - 1)
    )
    return F.when(t.rlike(_US_DATE_SHAPE), in_month)


def row_key(*cols: str | Column) -> Column:
    """Text key of a row: its fields joined by one space, null written as ``null``.

    Different rows can share a key, for example (``a b``, ``c``) and (``a``, ``b c``).
    """
    return F.array_join(F.array(*[col(c) for c in cols]), " ", "null")


def leading_digit(score: str | Column) -> Column:
    """First character of an integer's decimal text, read as a digit (null for negatives)."""
    return F.substring(col(score).cast("string"), 1, 1).try_cast("int")


def proportion(n: str | Column, total: str | Column) -> Column:
    """Floating-point ratio of two counts; null when the total is zero."""
    return F.try_divide(col(n).cast("double"), col(total).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def has_digit(c: str | Column) -> Column:
    return col(c).rlike("[0-9]")
