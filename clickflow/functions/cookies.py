"""Reading tracker cookies from a logged Cookie header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import DIGITS, digits_to_int, digits_to_long, part, split_all


def cookie_value(cookie: Column, name: str) -> Column:
    """Value of the first cookie named exactly ``name``; null when absent.

    Pieces are cut at ';' and trimmed of spaces; the name is the text before the
    first '=' (so 'xar_stat_uv' never matches 'ar_stat_uv').
    """
    pieces = F.transform(split_all(cookie, ";"), lambda p: F.trim(p))
    named = F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(name))
    first = part(named, 0)
    return F.when(first.contains("="), F.regexp_extract(first, r"(?s)\A[^=]*=(.*)\z", 1)) \
        .when(first.isNotNull(), F.lit(""))


def session_cookie_columns(value: Column) -> list[Column]:
    """``ssid``, ``sscount`` and ``last_ms`` from an ``ssid_count_ms`` cookie value."""
    parts = split_all(value, "_")
    ssid = part(parts, 0)
    return [F.when(ssid.rlike(DIGITS), ssid).alias("ssid"),
            digits_to_int(part(parts, 1)).alias("sscount"),
            digits_to_long(part(parts, 2)).alias("last_ms")]
