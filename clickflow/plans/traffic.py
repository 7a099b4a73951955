"""Jobs over the log topic: hits, flags, daily metrics, sessions, enrichment."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import client, domains, timefn
from clickflow.functions.logline import REF, field
from clickflow.operators import flags, hits as H, metrics, sessions
from clickflow.schemas import DAILY_METRICS
from clickflow.session import checkpoint_root, table_path
from clickflow.sources.tables import read_table

IDS = H.MESSAGE_ID
ORDER = ["sstime", *IDS]
# Hit columns of jobs that count keys over time and return no URL.
KEY_COLUMNS = ["uvid", "ssid", "cip", "sstime", "reporttime"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _message_key() -> F.Column:
    return F.concat_ws(":", F.col("kafka_partition").cast("string"), F.col("kafka_offset").cast("string"))


def hits_of(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = (), reuse: bool = False,
            columns: list[str] = H.HIT_COLUMNS) -> DataFrame:
    """Distinct valid hits of the log topic, with the hit ``columns`` that the job reads.

    With ``reuse`` (a job that reads the hits in several branches) the hits are
    checkpointed once to the shared checkpoint folder, so the raw topic is not
    scanned, parsed and de-duplicated again for every branch, and lineage is cut.
    """
    hits = H.parse_log_lines(_messages(spark, data_dir), extra=extra, columns=columns)
    if reuse:
        checkpoint_root(spark)
        hits = hits.checkpoint(eager=True)
    return hits


# --- parsing -----------------------------------------------------------------

def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hits, one per distinct valid message."""
    return hits_of(spark, data_dir)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct invalid message with the first reason it fails."""
    return H.rejected_log_lines(_messages(spark, data_dir))


def read_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as one row per message (redelivered copies once), value untouched."""
    return H.distinct_messages(_messages(spark, data_dir).select(*IDS, "kafka_ts", "value"))


# --- daily report ----------------------------------------------------------------

def daily_report_from_messages(messages: DataFrame) -> DataFrame:
    """The five daily metrics straight from messages (copies of a message count once)."""
    return metrics.daily_metrics(H.valid_hits(messages), event_key=_message_key())


def write_daily_report(messages: DataFrame, report_path: str, quarantine_path: str) -> None:
    """The flagship job: quarantine invalid lines and overwrite the report table.

    The topic is read and parsed once into a narrow frame (ids, hit fields,
    raw text only for invalid lines), persisted for the two outputs.  The
    report is one small file per run.
    """
    parsed = H.parse_once(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        H.quarantine_of(parsed).write.mode("overwrite").parquet(quarantine_path)
        report = metrics.daily_metrics(H.hits_of(parsed), event_key=_message_key())
        report.coalesce(1).write.mode("overwrite").parquet(report_path)
    finally:
        parsed.unpersist()


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the daily report computed from the log topic, written and read back."""
    report_path = table_path(spark, data_dir, "daily_report")
    write_daily_report(_messages(spark, data_dir), report_path, table_path(spark, data_dir, "quarantine"))
    return spark.read.schema(DAILY_METRICS).parquet(report_path)


def daily_metrics_half_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report with visitors and sessions counted per UTC half day."""
    return metrics.daily_metrics_half_day(H.valid_hits(_messages(spark, data_dir)), event_key=_message_key())


def first_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time, first day and hit count of every address and visitor."""
    return metrics.first_seen_keys(hits_of(spark, data_dir, columns=KEY_COLUMNS))


def accumulate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report totals plus the increments computed from the topic."""
    delta = daily_report_from_messages(_messages(spark, data_dir))
    return metrics.accumulate_daily(read_table(spark, data_dir, "daily_report"), delta)


# --- per-hit flags ---------------------------------------------------------------

def hit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit: pv = 1 and the four first-visit flags."""
    out = flags.hit_metrics(hits_of(spark, data_dir, reuse=True, columns=KEY_COLUMNS), IDS)
    return out.select(*IDS, "reporttime", "sstime", "uvid", "ssid", "cip", "pv", *flags.FLAGS)


def hit_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hit flags under half-day periods and arrival order."""
    arrival = ["kafka_ts", *IDS]
    out = flags.as_coded_flags(hits_of(spark, data_dir, extra=("kafka_ts",), reuse=True, columns=KEY_COLUMNS), arrival)
    return out.select(*IDS, "reporttime", "period", "sstime", "pv", *flags.FLAGS)


def daily_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of the legacy-rule flags."""
    return metrics.sum_flags_by_day(hit_metrics_as_coded(spark, data_dir))


def prior_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of strictly earlier hits per visitor-day, session-day, address, visitor."""
    out = flags.prior_hit_counts(hits_of(spark, data_dir, reuse=True, columns=KEY_COLUMNS))
    return out.select(*IDS, "prior_visitor_day", "prior_session_day", "prior_ip", "prior_visitor")


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly samples of the day's running totals."""
    return metrics.metric_series(flags.hit_metrics(hits_of(spark, data_dir, reuse=True, columns=KEY_COLUMNS), IDS))


def dashboard_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest eight hourly samples as five-number JSON arrays."""
    return metrics.recent_samples(metric_series(spark, data_dir), 8)


# --- sessions ----------------------------------------------------------------------

def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from hit times (30-minute gap), logged ids ignored."""
    out = sessions.sessionize(hits_of(spark, data_dir, reuse=True, columns=["uvid", "sstime"]), IDS)
    return out.select(*IDS, "uvid", "session_start", "hit_no")


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rebuilt session."""
    return sessions.session_summaries(
        sessions.sessionize(hits_of(spark, data_dir, reuse=True, columns=["uvid", "sstime", "url"]), IDS), IDS)


def session_hit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of each hit in its logged (visitor, session)."""
    out = sessions.session_hit_numbers(
        hits_of(spark, data_dir, reuse=True, columns=["uvid", "ssid", "sscount", "sstime"]), IDS)
    return out.select(*IDS, "uvid", "ssid", "sscount", "hit_no")


# --- enrichment --------------------------------------------------------------------

def page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's page name: the text after the last '/' of its URL."""
    return H.with_page_name(hits_of(spark, data_dir, columns=["url"])).select(*IDS, "url", "page_name")


def hit_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hit's time-first history key with a deterministic suffix."""
    return H.with_hit_key(hits_of(spark, data_dir, columns=KEY_COLUMNS)).select(*IDS, "row_key")


def report_day_in_zone(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Report day, day start and half-day start of each hit in zone ``tz``."""
    h = hits_of(spark, data_dir, columns=["sstime"])
    return h.select(*IDS, "sstime", *timefn.local_day_columns(F.col("sstime"), tz))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed client attributes of each hit."""
    msgs = _messages(spark, data_dir).select(*IDS, "value")
    valid = H.valid_hits(msgs.withColumn("_line", F.col("value")), [*IDS, "_line"])
    return H.distinct_messages(valid.select(*IDS, *client.profile_columns(F.col("_line"))))


def site_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts of page and referrer URLs with their site domain."""
    msgs = _messages(spark, data_dir).select(*IDS, "value")
    valid = H.valid_hits(msgs.withColumn("_ref", field(F.col("value"), REF)), [*IDS, "_ref"])
    urls = valid.select(F.explode(F.array(F.col("url"), F.col("_ref"))).alias("u"))
    hosts = urls.select(domains.url_host(F.col("u")).alias("host")).where(F.col("host") != "").distinct()
    return hosts.select("host", domains.site_domain(F.col("host")).alias("site_domain"))




# --- traffic breakdowns -----------------------------------------------------------

def page_traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct visitors per page name and UTC hour."""
    h = hits_of(spark, data_dir, columns=["sstime", "reporttime", "urlname", "uvid"]).select(timefn.hour_start_timestamp(F.col("sstime")).alias("hour"),
                                        "reporttime", "urlname", "uvid")
    return metrics.traffic_by(h, ["hour", "reporttime", "urlname"])


def referrer_sites_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and distinct visitors per day and referring site domain (hits with a referrer URL)."""
    msgs = _messages(spark, data_dir).select(*IDS, "value")
    valid = H.valid_hits(msgs.withColumn("_ref", field(F.col("value"), REF)), [*IDS, "_ref"])
    host = domains.url_host(F.col("_ref"))
    with_site = H.distinct_messages(
        valid.where(host != "").select(*IDS, "reporttime", "uvid", domains.site_domain(host).alias("referrer_site")))
    return metrics.traffic_by(with_site, ["reporttime", "referrer_site"])


# --- reference SQL (DuckDB dialect, tables as views under their own names) ----
# Written independently of the DataFrame code: distinct counts, NOT EXISTS and
# correlated counts instead of the aggregations and prefix scans above.

HITS_SQL = """
WITH msg AS (
  SELECT kafka_partition, kafka_offset, any_value(kafka_ts) AS kafka_ts, any_value(value) AS value
  FROM log_lines GROUP BY kafka_partition, kafka_offset
), f AS (
  SELECT *, string_split(value, '|') AS f FROM msg WHERE value IS NOT NULL
), t AS (
  SELECT *, string_split(f[15], '_') AS tok FROM f WHERE len(f) = 16
), hits AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, f[1] AS url, f[2] AS urlname, f[14] AS uvid,
         tok[1] AS ssid, CAST(tok[2] AS INTEGER) AS sscount, CAST(tok[3] AS BIGINT) AS sstime,
         f[16] AS cip, DATE '1970-01-01' + CAST(CAST(tok[3] AS BIGINT) // 86400000 AS INTEGER) AS reporttime,
         f AS fields
  FROM t
  WHERE len(tok) = 3
    AND regexp_full_match(tok[2], '[0-9]+') AND TRY_CAST(tok[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL
    AND f[14] <> '' AND tok[1] <> '' AND f[16] <> ''
)
"""

PARSE_LOG_LINES_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset, url, urlname, uvid, ssid, sscount, sstime, cip, reporttime FROM hits
"""

REJECTED_LOG_LINES_SQL = """
WITH msg AS (
  SELECT kafka_partition, kafka_offset, any_value(value) AS value
  FROM log_lines GROUP BY kafka_partition, kafka_offset
), f AS (SELECT *, string_split(value, '|') AS f FROM msg
), t AS (SELECT *, CASE WHEN len(f) = 16 THEN string_split(f[15], '_') END AS tok FROM f
), r AS (
  SELECT kafka_partition, kafka_offset, value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN len(f) <> 16 THEN 'field_count'
         WHEN len(tok) <> 3 THEN 'session_token'
         WHEN NOT (regexp_full_match(tok[2], '[0-9]+') AND TRY_CAST(tok[2] AS INTEGER) IS NOT NULL
                   AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL)
              THEN 'not_numeric'
         WHEN f[14] = '' OR tok[1] = '' OR f[16] = '' THEN 'empty_id' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

READ_LOG_TOPIC_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM log_lines
"""

DAILY_TRAFFIC_REPORT_SQL = HITS_SQL + """
, d AS (SELECT reporttime, count(*) AS pv, count(DISTINCT uvid) AS uv, count(DISTINCT ssid) AS vv
        FROM hits GROUP BY reporttime)
, ip AS (SELECT day, count(*) AS n FROM (
           SELECT cip, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
           FROM hits GROUP BY cip) GROUP BY day)
, cu AS (SELECT day, count(*) AS n FROM (
           SELECT uvid, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
           FROM hits GROUP BY uvid) GROUP BY day)
SELECT d.reporttime, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, CAST(vv AS BIGINT) AS vv,
       CAST(coalesce(ip.n, 0) AS BIGINT) AS newip, CAST(coalesce(cu.n, 0) AS BIGINT) AS newcust
FROM d LEFT JOIN ip ON ip.day = d.reporttime LEFT JOIN cu ON cu.day = d.reporttime
"""

DAILY_METRICS_HALF_DAY_SQL = HITS_SQL + """
, h AS (SELECT *, CASE WHEN sstime % 86400000 < 43200000 THEN 0 ELSE 1 END AS period FROM hits)
, d AS (SELECT reporttime, count(*) AS pv, count(DISTINCT (period, uvid)) AS uv,
               count(DISTINCT (period, ssid)) AS vv FROM h GROUP BY reporttime)
, ip AS (SELECT day, count(*) AS n FROM (
           SELECT cip, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
           FROM hits GROUP BY cip) GROUP BY day)
, cu AS (SELECT day, count(*) AS n FROM (
           SELECT uvid, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
           FROM hits GROUP BY uvid) GROUP BY day)
SELECT d.reporttime, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, CAST(vv AS BIGINT) AS vv,
       CAST(coalesce(ip.n, 0) AS BIGINT) AS newip, CAST(coalesce(cu.n, 0) AS BIGINT) AS newcust
FROM d LEFT JOIN ip ON ip.day = d.reporttime LEFT JOIN cu ON cu.day = d.reporttime
"""

HIT_METRICS_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset, reporttime, sstime, uvid, ssid, cip, 1 AS pv,
  CAST(row_number() OVER (PARTITION BY reporttime, uvid ORDER BY sstime, kafka_partition, kafka_offset) = 1 AS INTEGER) AS uv,
  CAST(row_number() OVER (PARTITION BY reporttime, ssid ORDER BY sstime, kafka_partition, kafka_offset) = 1 AS INTEGER) AS vv,
  CAST(row_number() OVER (PARTITION BY cip ORDER BY sstime, kafka_partition, kafka_offset) = 1 AS INTEGER) AS newip,
  CAST(row_number() OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) = 1 AS INTEGER) AS newcust
FROM hits
"""

HIT_METRICS_AS_CODED_SQL = HITS_SQL + """
, h AS (SELECT *, CASE WHEN sstime % 86400000 < 43200000 THEN 0 ELSE 1 END AS period,
               (sstime // 86400000) * 86400000 + (CASE WHEN sstime % 86400000 < 43200000 THEN 0 ELSE 43200000 END) AS pstart
        FROM hits)
SELECT kafka_partition, kafka_offset, reporttime, period, sstime, 1 AS pv,
  CAST(NOT EXISTS (SELECT 1 FROM h e WHERE e.uvid = h.uvid AND e.sstime >= h.pstart AND e.sstime < h.sstime
        AND (e.kafka_ts, e.kafka_partition, e.kafka_offset) < (h.kafka_ts, h.kafka_partition, h.kafka_offset)) AS INTEGER) AS uv,
  CAST(NOT EXISTS (SELECT 1 FROM h e WHERE e.ssid = h.ssid AND e.sstime >= h.pstart AND e.sstime < h.sstime
        AND (e.kafka_ts, e.kafka_partition, e.kafka_offset) < (h.kafka_ts, h.kafka_partition, h.kafka_offset)) AS INTEGER) AS vv,
  CAST(NOT EXISTS (SELECT 1 FROM h e WHERE e.cip = h.cip AND e.sstime < h.sstime
        AND (e.kafka_ts, e.kafka_partition, e.kafka_offset) < (h.kafka_ts, h.kafka_partition, h.kafka_offset)) AS INTEGER) AS newip,
  CAST(NOT EXISTS (SELECT 1 FROM h e WHERE e.uvid = h.uvid AND e.sstime < h.sstime
        AND (e.kafka_ts, e.kafka_partition, e.kafka_offset) < (h.kafka_ts, h.kafka_partition, h.kafka_offset)) AS INTEGER) AS newcust
FROM h
"""

PRIOR_HIT_COUNTS_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset,
  count(*) OVER (PARTITION BY uvid, reporttime ORDER BY sstime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_visitor_day,
  count(*) OVER (PARTITION BY ssid, reporttime ORDER BY sstime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_session_day,
  count(*) OVER (PARTITION BY cip ORDER BY sstime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ip,
  count(*) OVER (PARTITION BY uvid ORDER BY sstime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_visitor
FROM hits
"""

FIRST_SEEN_KEYS_SQL = HITS_SQL + """
SELECT 'ip' AS kind, cip AS key, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS first_day,
       min(sstime) AS first_sstime, count(*) AS hits FROM hits GROUP BY cip
UNION ALL
SELECT 'visitor', uvid, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER),
       min(sstime), count(*) FROM hits GROUP BY uvid
"""

SESSIONIZE_HITS_SQL = HITS_SQL + """
, g AS (SELECT *, CASE WHEN sstime - lag(sstime) OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset)
                        <= 1800000 THEN 0 ELSE 1 END AS opens FROM hits)
, n AS (SELECT *, sum(opens) OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) AS sn FROM g)
SELECT kafka_partition, kafka_offset, uvid,
       min(sstime) OVER (PARTITION BY uvid, sn) AS session_start,
       CAST(row_number() OVER (PARTITION BY uvid, sn ORDER BY sstime, kafka_partition, kafka_offset) - 1 AS INTEGER) AS hit_no
FROM n
"""

SESSION_SUMMARIES_SQL = HITS_SQL + """
, g AS (SELECT *, CASE WHEN sstime - lag(sstime) OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset)
                        <= 1800000 THEN 0 ELSE 1 END AS opens FROM hits)
, n AS (SELECT *, sum(opens) OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) AS sn FROM g)
SELECT uvid, min(sstime) AS session_start, max(sstime) AS session_end, max(sstime) - min(sstime) AS duration_ms,
       count(*) AS hits, arg_min(url, (sstime, kafka_partition, kafka_offset)) AS first_url,
       arg_max(url, (sstime, kafka_partition, kafka_offset)) AS last_url,
       DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS reporttime
FROM n GROUP BY uvid, sn
"""

SESSION_HIT_NUMBERS_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset, uvid, ssid, sscount,
       CAST(row_number() OVER (PARTITION BY uvid, ssid ORDER BY sstime, kafka_partition, kafka_offset) - 1 AS INTEGER) AS hit_no
FROM hits
"""

METRIC_SERIES_SQL = HIT_METRICS_SQL.replace("SELECT kafka_partition, kafka_offset, reporttime, sstime,",
                                            ", hm AS (SELECT kafka_partition, kafka_offset, reporttime, sstime,", 1) + """
)
, hours AS (SELECT DISTINCT reporttime, sstime // 3600000 AS h FROM hm)
SELECT make_timestamp(h * 3600000 * 1000) AS sample_time, hours.reporttime,
  (SELECT CAST(sum(pv) AS BIGINT) FROM hm WHERE hm.reporttime = hours.reporttime AND hm.sstime < (h + 1) * 3600000) AS pv,
  (SELECT CAST(sum(uv) AS BIGINT) FROM hm WHERE hm.reporttime = hours.reporttime AND hm.sstime < (h + 1) * 3600000) AS uv,
  (SELECT CAST(sum(vv) AS BIGINT) FROM hm WHERE hm.reporttime = hours.reporttime AND hm.sstime < (h + 1) * 3600000) AS vv,
  (SELECT CAST(sum(newip) AS BIGINT) FROM hm WHERE hm.reporttime = hours.reporttime AND hm.sstime < (h + 1) * 3600000) AS newip,
  (SELECT CAST(sum(newcust) AS BIGINT) FROM hm WHERE hm.reporttime = hours.reporttime AND hm.sstime < (h + 1) * 3600000) AS newcust
FROM hours
"""

DASHBOARD_SAMPLES_SQL = "WITH ms AS (" + METRIC_SERIES_SQL.strip().replace("WITH msg AS", "SELECT * FROM (WITH msg AS", 1) + """
))
SELECT CAST(row_number() OVER (ORDER BY sample_time) AS INTEGER) AS position, sample_time,
       '[' || pv || ',' || uv || ',' || vv || ',' || newip || ',' || newcust || ']' AS payload
FROM (SELECT * FROM ms ORDER BY sample_time DESC LIMIT 8)
"""

PAGE_NAMES_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset, url, regexp_extract(url, '[^/]*$') AS page_name FROM hits
"""

HIT_ROW_KEYS_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset,
       CAST(sstime AS VARCHAR) || '_' || uvid || '_' || ssid || '_' || cip || '_' || CAST(kafka_offset % 100 AS VARCHAR) AS row_key
FROM hits
"""

REPORT_DAY_IN_ZONE_SQL = HITS_SQL + """
, l AS (SELECT kafka_partition, kafka_offset, sstime,
               timezone('Asia/Shanghai', CAST(make_timestamp(sstime * 1000) AS TIMESTAMPTZ)) AS local_ts FROM hits)
SELECT kafka_partition, kafka_offset, sstime, CAST(local_ts AS DATE) AS local_day,
       epoch_ms(timezone('Asia/Shanghai', CAST(CAST(local_ts AS DATE) AS TIMESTAMP))) AS day_start_ms,
       epoch_ms(timezone('Asia/Shanghai', CAST(CAST(local_ts AS DATE) AS TIMESTAMP)
                + CASE WHEN hour(local_ts) < 12 THEN INTERVAL 0 HOUR ELSE INTERVAL 12 HOUR END)) AS half_day_start_ms
FROM l
"""

CLIENT_PROFILES_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset,
  CASE WHEN regexp_full_match(fields[5], '[0-9]+x[0-9]+') THEN TRY_CAST(split_part(fields[5], 'x', 1) AS INTEGER) END AS screen_width,
  CASE WHEN regexp_full_match(fields[5], '[0-9]+x[0-9]+') THEN TRY_CAST(split_part(fields[5], 'x', 2) AS INTEGER) END AS screen_height,
  CASE WHEN regexp_full_match(fields[6], '[0-9]+-bit') THEN TRY_CAST(split_part(fields[6], '-', 1) AS INTEGER) END AS color_depth,
  nullif(lower(fields[7]), '') AS language,
  CASE fields[8] WHEN '1' THEN 1 WHEN '0' THEN 0 END AS java_enabled,
  CASE fields[9] WHEN '1' THEN 1 WHEN '0' THEN 0 END AS cookies_enabled,
  nullif(fields[10], '') AS flash_version
FROM hits
"""

SITE_DOMAINS_SQL = HITS_SQL + """
, u AS (SELECT url AS u FROM hits UNION ALL SELECT fields[12] FROM hits)
, h AS (SELECT DISTINCT lower(regexp_extract(u, '://([^/?#:]*)', 1)) AS host FROM u WHERE contains(u, '://'))
, d AS (SELECT host, regexp_replace(host, '^www\\.', '') AS d FROM h WHERE host <> '')
, s AS (SELECT host, d, string_split(d, '.') AS l FROM d)
SELECT host, CASE
  WHEN len(l) <= 2 OR regexp_full_match(d, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') THEN d
  WHEN list_contains(string_split('cat coop int museum pro travel xxx com net gov org mil edu biz info name ac co ed gv nt bj hz sh tj cq he nm ln jl hl js zj ah hb hn gd gx hi sc gz yn xz sn gs qh nx xj tw hk mo fj ha jx sd', ' '), l[-2])
       AND regexp_full_match(l[-1], '[a-z][a-z]') THEN l[-3] || '.' || l[-2] || '.' || l[-1]
  ELSE l[-2] || '.' || l[-1] END AS site_domain
FROM s
"""

ACCUMULATE_REPORT_SQL = "WITH inc AS (" + DAILY_TRAFFIC_REPORT_SQL.strip().replace("WITH msg AS", "SELECT * FROM (WITH msg AS", 1) + """
))
SELECT reporttime, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(vv) AS BIGINT) AS vv,
       CAST(sum(newip) AS BIGINT) AS newip, CAST(sum(newcust) AS BIGINT) AS newcust
FROM (SELECT reporttime, pv, uv, vv, newip, newcust FROM daily_report UNION ALL SELECT * FROM inc)
GROUP BY reporttime
"""

DAILY_METRICS_AS_CODED_SQL = "WITH hm AS (" + HIT_METRICS_AS_CODED_SQL.strip().replace("WITH msg AS", "SELECT * FROM (WITH msg AS", 1) + """
))
SELECT reporttime, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(vv) AS BIGINT) AS vv,
       CAST(sum(newip) AS BIGINT) AS newip, CAST(sum(newcust) AS BIGINT) AS newcust
FROM hm GROUP BY reporttime
"""

PAGE_TRAFFIC_HOURLY_SQL = HITS_SQL + """
SELECT make_timestamp((sstime // 3600000) * 3600000 * 1000) AS hour, reporttime, urlname,
       count(*) AS pv, count(DISTINCT uvid) AS uv
FROM hits GROUP BY ALL
"""

REFERRER_SITES_DAILY_SQL = HITS_SQL + """
, h AS (SELECT reporttime, uvid, lower(regexp_extract(fields[12], '://([^/?#:]*)', 1)) AS host
        FROM hits WHERE contains(fields[12], '://'))
, d AS (SELECT reporttime, uvid, regexp_replace(host, '^www\\.', '') AS d FROM h WHERE host <> '')
, s AS (SELECT reporttime, uvid, d, string_split(d, '.') AS l FROM d)
, r AS (SELECT reporttime, uvid, CASE
  WHEN len(l) <= 2 OR regexp_full_match(d, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') THEN d
  WHEN list_contains(string_split('cat coop int museum pro travel xxx com net gov org mil edu biz info name ac co ed gv nt bj hz sh tj cq he nm ln jl hl js zj ah hb hn gd gx hi sc gz yn xz sn gs qh nx xj tw hk mo fj ha jx sd', ' '), l[-2])
       AND regexp_full_match(l[-1], '[a-z][a-z]') THEN l[-3] || '.' || l[-2] || '.' || l[-1]
  ELSE l[-2] || '.' || l[-1] END AS referrer_site FROM s)
SELECT reporttime, referrer_site, count(*) AS pv, count(DISTINCT uvid) AS uv FROM r GROUP BY ALL
"""
