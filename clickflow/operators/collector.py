"""The collector's work as a table job: tracker requests to log lines.

``keyed`` (the intended rule) picks the 15 tracker values by name and decodes
each; ``positional`` is the legacy collector rule: decode the whole query,
cut it at '&' and keep each piece's value by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.cookies import cookie_value, session_cookie_columns
from clickflow.functions.text import split_all
from clickflow.functions.urlcodec import decodable, strict_url_decode

# The tracker's beacon parameters, in log-line order (the address follows).
BEACON_KEYS = ("url", "urlname", "title", "chset", "scr", "col", "lg", "je", "ce", "fv", "cnv",
               "ref", "uagent", "stat_uv", "stat_ss")


def beacons_to_lines(requests: DataFrame, query: str = "query", addr: str = "remote_addr",
                     keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One pipe-joined line per request whose values decode; null queries skipped.

    Each piece of the query is split once at its first '='; the first piece of
    each known name wins and a missing name gives ''.  Decoded '|' becomes
    '%7C' so a value can never shift the fields of the line.  The names and
    values of the pieces are computed once per request as two arrays; each
    tracker name is then one ``array_position`` lookup, and the decoding is
    plain column expressions.
    """
    pieces = split_all(F.col(query), "&")
    names = F.transform(pieces, lambda p: F.substring_index(p, "=", 1))
    values = F.transform(pieces, lambda p: F.when(F.instr(p, "=") > 0, F.substr(p, F.instr(p, "=") + 1))
                         .otherwise(F.lit("")))
    split = (requests.where(F.col(query).isNotNull())
             .select(*keep, F.col(addr).alias("_addr"), names.alias("_names"), values.alias("_values")))
    raw = split.select(*keep, "_addr", *[
        F.coalesce(F.get(F.col("_values"), F.array_position(F.col("_names"), F.lit(k)).cast("int") - 1),
                   F.lit("")).alias(f"_v{i}") for i, k in enumerate(BEACON_KEYS)])
    cols = [F.col(f"_v{i}") for i in range(len(BEACON_KEYS))]
    ok = reduce(lambda x, y: x & y, [decodable(c) for c in cols])
    decoded = [F.replace(F.try_url_decode(c), F.lit("|"), F.lit("%7C")) for c in cols]
    line = F.concat_ws("|", *decoded, F.col("_addr"))
    return raw.where(ok).select(*keep, line.alias("line"))


# One '&'-delimited piece (never the empty tail of the text): its value when
# the piece is ``name=value=*`` with a non-empty value free of '=', else nothing.
_POSITIONAL_PIECE = r"(?!\z)(?:[^=&]*=([^=&]+)=*|[^&]*)(?:&|\z)"


def beacons_to_lines_positional(requests: DataFrame, query: str = "query", addr: str = "remote_addr",
                                keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The legacy rule: decode the whole query, then cut and keep values by position.

    A decoded '&' or '=' inside a value shifts or blanks later fields.  The
    value of a piece is group 1 of ``^[^=]*=([^=]+)=*$``, else ''; trailing
    empty pieces are dropped.  Each piece becomes ``value|`` in one
    ``regexp_replace`` pass, and the address follows.
    """
    decoded = strict_url_decode(F.col(query))
    trimmed = F.regexp_replace(decoded, r"&+\z", "")
    values = F.regexp_replace(trimmed, _POSITIONAL_PIECE, "$1|")
    return (requests.where(F.col(query).isNotNull())
            .select(*keep, decoded.alias("_decoded"), F.col(addr).alias("_addr"), values.alias("_values"))
            .where(F.col("_decoded").isNotNull())
            .select(*keep, F.concat(F.col("_values"), F.col("_addr")).alias("line")))


def cookie_identity(requests: DataFrame, cookie: str = "cookie",
                    keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Visitor id and session state recovered from the logged Cookie header."""
    ss = cookie_value(F.col(cookie), "ar_stat_ss")
    return requests.select(*keep, cookie_value(F.col(cookie), "ar_stat_uv").alias("uvid"),
                           *session_cookie_columns(ss))


def beacon_lines(requests: DataFrame, mode: str = "keyed", query: str = "query", addr: str = "remote_addr",
                 keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Lines by the intended rule (``'keyed'``) or the legacy one (``'positional'``)."""
    if mode == "keyed":
        return beacons_to_lines(requests, query, addr, keep)
    if mode == "positional":
        return beacons_to_lines_positional(requests, query, addr, keep)
    raise ValueError(f"unknown mode {mode!r}")
