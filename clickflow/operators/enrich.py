"""Enrichment of hit tables with derived columns (all built-in column expressions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import client, cookies, domains, timefn
from clickflow.functions.text import utc_date


def with_report_day(hits: DataFrame, tz: str = "UTC", bucket: str = "day", time: str = "sstime") -> DataFrame:
    """Add ``reporttime`` (calendar day of ``time`` in ``tz``) and ``period_start_ms``.

    ``bucket='day'`` counts from local midnight; ``'half_day'`` from local
    00:00 or 12:00.  Zone rules come from the zone database, never from the
    session time zone.
    """
    if bucket not in ("day", "half_day"):
        raise ValueError(f"unknown bucket {bucket!r}")
    if tz == "UTC":
        day = utc_date(F.col(time))
        start = F.floor(F.col(time) / F.lit(timefn.DAY_MS)) * F.lit(timefn.DAY_MS)
        if bucket == "half_day":
            start = start + timefn.half_day_period(F.col(time)) * F.lit(timefn.DAY_MS // 2)
        return hits.withColumn("reporttime", day).withColumn("period_start_ms", start.cast("bigint"))
    local_day, day_start, half_start = timefn.local_day_columns(F.col(time), tz)
    start = day_start if bucket == "day" else half_start
    return hits.withColumn("reporttime", local_day).withColumn("period_start_ms", start)


def with_site_domain(df: DataFrame, url: str = "url", name: str = "site_domain") -> DataFrame:
    """Add the site domain of the URL's host ('' host gives null)."""
    host = domains.url_host(F.col(url))
    return df.withColumn(name, F.when(host != "", domains.site_domain(host)))


def with_cookie_identity(requests: DataFrame, cookie: str = "cookie") -> DataFrame:
    """Add ``uvid``, ``ssid``, ``sscount`` and ``last_ms`` read from a Cookie header."""
    ss = cookies.cookie_value(F.col(cookie), "ar_stat_ss")
    return requests.select("*", cookies.cookie_value(F.col(cookie), "ar_stat_uv").alias("uvid"),
                           *cookies.session_cookie_columns(ss))


def with_client_profile(lines: DataFrame, line: str = "value") -> DataFrame:
    """Add typed client attributes (screen, colour depth, language, flags, Flash) of log lines."""
    return lines.select("*", *client.profile_columns(F.col(line)))
