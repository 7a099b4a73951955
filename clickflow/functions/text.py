"""Small text predicates shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; Java's $ would also match before a final
# line break.
DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def is_digits(c: Column) -> Column:
    """True when ``c`` is non-empty ASCII digits (null stays null)."""
    return c.rlike(DIGITS)


def digits_to_int(c: Column) -> Column:
    """ASCII digits to int; null when not digits or out of range."""
    return F.when(is_digits(c), c.try_cast("int"))


def digits_to_long(c: Column) -> Column:
    """ASCII digits to bigint; null when not digits or out of range."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def part(arr: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when absent (never throws)."""
    return F.get(arr, index)


def split_all(c: Column, sep_regex: str) -> Column:
    """Split keeping trailing empty pieces (Java's split would drop them)."""
    return F.split(c, sep_regex, -1)


def utc_date(epoch_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    days = F.floor(epoch_ms / F.lit(86_400_000)).try_cast("int")
    return F.date_from_unix_date(days)
