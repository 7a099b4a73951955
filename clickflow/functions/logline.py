"""Splitting and validating one log line (16 pipe-separated fields).

Field order: url, urlname, title, chset, scr, col, lg, je, ce, fv, cnv, ref,
uagent, stat_uv, stat_ss, cip.  ``stat_ss`` is ``ssid_sscount_sstime`` where
``sstime`` is the client time of the hit in epoch ms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import digits_to_int, digits_to_long, part, split_all, utc_date

FIELD_COUNT = 16
URL, URLNAME, TITLE, CHSET, SCR, COL, LG, JE, CE, FV, CNV, REF, UAGENT, STAT_UV, STAT_SS, CIP = range(16)

# Reasons a message is not a valid hit, in the order they are tested.
REASONS = ("null_value", "field_count", "session_token", "not_numeric", "empty_id")


# The shape of a valid line: 13 fields, a non-empty visitor id, the session
# token ``ssid_sscount_sstime`` (non-empty ssid without '_', two digit runs) and
# a non-empty address -- exactly 16 fields.  One linear scan decides it; only
# the numeric ranges need a cast.
VALID_SHAPE = r"\A(?:[^|]*\|){13}[^|]+\|[^|_]+_[0-9]+_[0-9]+\|[^|]+\z"


def fields(value: Column) -> Column:
    return split_all(value, r"\|")


def nth_field(value: Column, index: int) -> Column:
    """Field ``index`` (0-based) without building the field array."""
    return F.substring_index(F.substring_index(value, "|", index + 1), "|", -1)


def _late_field(value: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a line of ``FIELD_COUNT`` fields, found from the line's end.

    The ids and the session token come last, behind long texts that need not be searched for it.
    """
    return F.substring_index(F.substring_index(value, "|", index - FIELD_COUNT), "|", 1)


def _token_parts(value: Column) -> tuple[Column, Column, Column]:
    token = _late_field(value, STAT_SS)
    return (F.substring_index(token, "_", 1),
            F.substring_index(F.substring_index(token, "_", 2), "_", -1),
            F.substring_index(token, "_", -1))


def is_valid(value: Column) -> Column:
    """True for a valid hit line (false for null)."""
    _, count, time = _token_parts(value)
    return (F.coalesce(value.rlike(VALID_SHAPE), F.lit(False))
            & count.try_cast("int").isNotNull() & time.try_cast("bigint").isNotNull())


def hit_columns(value: Column) -> dict[str, Column]:
    """Typed hit columns of a line known to be valid."""
    ssid, count, time = _token_parts(value)
    sstime = time.try_cast("bigint")
    return {
        "url": F.substring_index(value, "|", 1),
        "urlname": nth_field(value, URLNAME),
        "uvid": _late_field(value, STAT_UV),
        "ssid": ssid,
        "sscount": count.try_cast("int"),
        "sstime": sstime,
        "cip": F.substring_index(value, "|", -1),
        "reporttime": utc_date(sstime),
    }


def rejection_reason(value: Column) -> Column:
    """The first rule a line breaks, or null when it is valid."""
    f = fields(value)
    token = split_all(part(f, STAT_SS), "_")
    uvid, ssid, cip = part(f, STAT_UV), part(token, 0), part(f, CIP)
    sscount, sstime = digits_to_int(part(token, 1)), digits_to_long(part(token, 2))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.size(f) != FIELD_COUNT, F.lit("field_count"))
        .when(F.size(token) != 3, F.lit("session_token"))
        .when(sscount.isNull() | sstime.isNull(), F.lit("not_numeric"))
        .when((uvid == "") | (ssid == "") | (cip == ""), F.lit("empty_id"))
    )


def field(value: Column, index: int) -> Column:
    """Raw field ``index`` (0-based) of a line."""
    return nth_field(value, index)
