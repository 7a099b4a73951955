"""Log messages to typed hits, rejected lines, history keys and page names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.logline import hit_columns, is_valid, rejection_reason
from clickflow.functions.text import digits_to_long, part, split_all, utc_date

MESSAGE_ID = ["kafka_partition", "kafka_offset"]
HIT_COLUMNS = ["url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip", "reporttime"]


def distinct_messages(messages: DataFrame, ids: list[str] = MESSAGE_ID) -> DataFrame:
    """One row per message id: a redelivered copy is the same message.

    A copy is the identical record, so columns derived from it are identical
    too: a plain ``distinct`` (a hash aggregate on the row, no per-column
    buffers) merges copies.  Project to the needed columns first so that only
    they are shuffled.
    """
    return messages.distinct()


def valid_hits(messages: DataFrame, keep: list[str] = MESSAGE_ID, value: str = "value") -> DataFrame:
    """Valid hits of every message, copies not merged (for distinct-based work).

    The filter is one regular-expression scan of the line; fields are cut
    only for the rows that pass.
    """
    cols = hit_columns(F.col(value))
    return messages.where(is_valid(F.col(value))).select(*keep, *[c.alias(n) for n, c in cols.items()])


def parse_log_lines(messages: DataFrame, ids: list[str] = MESSAGE_ID,
                    value: str = "value", extra: tuple[str, ...] = (),
                    columns: list[str] = HIT_COLUMNS) -> DataFrame:
    """Typed hits: one row per distinct valid message (``ids``, ``extra``, ``columns``).

    The columns are projected before the de-duplicating shuffle, so a job that
    names only short id and time columns sends no URL over the network.
    """
    keep = [*ids, *extra]
    # Copies of a message are identical rows, so a plain distinct (a hash
    # aggregate on the projected columns, no per-column buffers) merges them.
    return valid_hits(messages, keep, value).select(*keep, *columns).distinct()


def rejected_log_lines(messages: DataFrame, ids: list[str] = MESSAGE_ID,
                       value: str = "value") -> DataFrame:
    """Quarantine rows: every distinct invalid message with the first failing reason."""
    v = F.col(value)
    bad = messages.where(~is_valid(v)).select(*ids, v.alias("value"), rejection_reason(v).alias("reason"))
    return distinct_messages(bad, ids)


def parse_once(messages: DataFrame, ids: list[str] = MESSAGE_ID, value: str = "value") -> DataFrame:
    """Every message parsed once: ``_ok``, the hit columns of valid lines, and the
    raw text and reason of invalid ones (null otherwise).

    Jobs that both quarantine and aggregate persist this narrow frame instead
    of reading and parsing the raw topic twice; the raw text is kept only for
    the few invalid lines.
    """
    v = F.col(value)
    ok = is_valid(v)
    cols = hit_columns(v)
    return messages.select(*ids, ok.alias("_ok"), *[F.when(ok, c).alias(n) for n, c in cols.items()],
                           F.when(~ok, v).alias("value"), F.when(~ok, rejection_reason(v)).alias("reason"))


def quarantine_of(parsed: DataFrame, ids: list[str] = MESSAGE_ID) -> DataFrame:
    """Distinct invalid messages of a ``parse_once`` frame."""
    return distinct_messages(parsed.where(~F.col("_ok")).select(*ids, "value", "reason"), ids)


def hits_of(parsed: DataFrame, ids: list[str] = MESSAGE_ID) -> DataFrame:
    """Valid hits (copies not merged) of a ``parse_once`` frame."""
    return parsed.where(F.col("_ok")).select(*ids, *HIT_COLUMNS)


def with_hit_key(hits: DataFrame, suffix: str = "kafka_offset", name: str = "row_key") -> DataFrame:
    """Add the time-first key ``sstime_uvid_ssid_cip_n``, ``n = suffix mod 100``.

    The suffix is deterministic, so re-writing a hit gives the same key.
    """
    key = F.concat_ws("_", F.col("sstime").cast("string"), "uvid", "ssid", "cip",
                      F.pmod(F.col(suffix), F.lit(100)).cast("string"))
    return hits.withColumn(name, key)


def history_to_hits(history: DataFrame) -> DataFrame:
    """Stored history rows back to hits; the time comes from the first key part."""
    parts = split_all(F.col("row_key"), "_")
    sstime = digits_to_long(part(parts, 0))
    return (history
            .where((F.size(parts) == 5) & sstime.isNotNull())
            .select("row_key",
                    sstime.alias("sstime"),
                    part(parts, 1).alias("uvid"),
                    part(parts, 2).alias("ssid"),
                    part(parts, 3).alias("cip"),
                    "url", "urlname",
                    utc_date(sstime).alias("reporttime")))


def with_key_day(history: DataFrame, name: str = "reporttime") -> DataFrame:
    """Add the UTC day of the time that ``row_key`` begins with; null if it is no number."""
    return history.withColumn(name, utc_date(digits_to_long(F.substring_index("row_key", "_", 1))))


def with_page_name(df: DataFrame, url: str = "url", name: str = "page_name") -> DataFrame:
    """Text after the last '/', query and fragment included; the whole url without '/'."""
    return df.withColumn(name, F.substring_index(F.col(url), "/", -1))
