"""Converters from stored cell bytes to text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(v: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def be_int64(v: Column) -> Column:
    """8-byte big-endian signed integer; null unless exactly 8 bytes."""
    return F.when(F.octet_length(v) == 8, F.conv(F.hex(v), 16, -10).cast("bigint"))


def be_int32(v: Column) -> Column:
    """4-byte big-endian signed integer; null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "text": utf8_text,
    "long": be_int64,
    "int": be_int32,
}
