"""Collector jobs: raw tracker requests to log lines, cookies and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import collector, hits as H, metrics
from clickflow.schemas import DAILY_METRICS
from clickflow.session import table_path
from clickflow.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "beacon_requests")


def write_lines(lines: DataFrame, path: str) -> None:
    """Publish lines as UTF-8 text files, one line per row."""
    lines.select("line").write.mode("overwrite").text(path)


def collect_beacon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable request as one log line, published as text files.

    Requests are decoded once, into a table of request ids and lines; the text is
    published from that table.
    """
    index = table_path(spark, data_dir, "beacon_line_index")
    collector.beacons_to_lines(_requests(spark, data_dir)).write.mode("overwrite").parquet(index)
    lines = spark.read.schema("request_id bigint, line string").parquet(index)
    write_lines(lines, table_path(spark, data_dir, "beacon_lines"))
    return lines


def beacon_lines_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines by the legacy positional rule (decode first, values by position)."""
    return collector.beacons_to_lines_positional(_requests(spark, data_dir))


def cookie_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor id and session state from each request's Cookie header."""
    return collector.cookie_identity(_requests(spark, data_dir))


def beacons_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: requests -> lines -> hits -> the five daily metrics.

    Lines that are not valid hits go to a quarantine; each request is one hit
    (its id stands in for the message position).  Requests are decoded once;
    the parsed lines are persisted for the quarantine and the report, which is
    written and read back.
    """
    ids = ["request_id"]
    parsed = H.parse_once(collector.beacons_to_lines(_requests(spark, data_dir)), ids, "line")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    out = table_path(spark, data_dir, "beacon_report")
    try:
        H.quarantine_of(parsed, ids).write.mode("overwrite").parquet(table_path(spark, data_dir, "beacon_quarantine"))
        metrics.daily_metrics(H.hits_of(parsed, ids)).coalesce(1).write.mode("overwrite").parquet(out)
    finally:
        parsed.unpersist()
    return spark.read.schema(DAILY_METRICS).parquet(out)


# --- reference SQL (DuckDB) ---------------------------------------------------
# DuckDB's url_decode leaves '+' and bad escapes alone but fails on invalid
# UTF-8, so strict decoding is: no bad escape, '+' to space, try(url_decode).


def _duck_decode(expr: str) -> str:
    bad = f"regexp_matches({expr}, '%($|.$|[^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f])')"
    return f"CASE WHEN NOT {bad} THEN try(url_decode(replace({expr}, '+', ' '))) END"


BEACON_KEYS_SQL = ", ".join(f"'{k}'" for k in collector.BEACON_KEYS)

COLLECT_BEACON_LINES_SQL = f"""
WITH r AS (SELECT request_id, remote_addr, query FROM beacon_requests WHERE query IS NOT NULL),
p AS (SELECT request_id, remote_addr, unnest(string_split(query, '&')) AS piece,
             generate_subscripts(string_split(query, '&'), 1) AS pos FROM r),
kv AS (SELECT request_id, remote_addr, pos,
              CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1) ELSE piece END AS k,
              CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) ELSE '' END AS v FROM p),
firsts AS (SELECT request_id, k, arg_min(v, pos) AS v FROM kv GROUP BY request_id, k),
keys AS (SELECT unnest([{BEACON_KEYS_SQL}]) AS k, generate_subscripts([{BEACON_KEYS_SQL}], 1) AS i),
grid AS (SELECT r.request_id, r.remote_addr, keys.k, keys.i, coalesce(firsts.v, '') AS v
         FROM r CROSS JOIN keys LEFT JOIN firsts ON firsts.request_id = r.request_id AND firsts.k = keys.k),
dec AS (SELECT *, {_duck_decode("v")} AS d FROM grid)
SELECT request_id, string_agg(replace(d, '|', '%7C'), '|' ORDER BY i) || '|' || any_value(remote_addr) AS line
FROM dec GROUP BY request_id HAVING bool_and(d IS NOT NULL)
"""

BEACON_LINES_POSITIONAL_SQL = f"""
WITH r AS (SELECT request_id, remote_addr, {_duck_decode("query")} AS d FROM beacon_requests WHERE query IS NOT NULL),
ok AS (SELECT * FROM r WHERE d IS NOT NULL),
t AS (SELECT request_id, remote_addr, regexp_replace(d, '&+$', '') AS d FROM ok),
p AS (SELECT request_id, remote_addr,
             CASE WHEN d = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(d, '&') END AS pieces FROM t)
SELECT request_id,
       array_to_string(list_transform(pieces, lambda x: coalesce(regexp_extract(x, '^[^=]*=([^=]+)=*$', 1), '') || '|'), '')
       || remote_addr AS line
FROM p
"""

COOKIE_IDENTITY_SQL = """
WITH c AS (SELECT request_id, cookie,
                  list_transform(string_split(cookie, ';'), lambda x: trim(x, ' ')) AS pieces FROM beacon_requests),
f AS (SELECT request_id,
             list_filter(pieces, lambda x: split_part(x, '=', 1) = 'ar_stat_uv')[1] AS uvp,
             list_filter(pieces, lambda x: split_part(x, '=', 1) = 'ar_stat_ss')[1] AS ssp FROM c),
v AS (SELECT request_id,
             CASE WHEN uvp IS NULL THEN NULL WHEN strpos(uvp, '=') > 0 THEN substr(uvp, strpos(uvp, '=') + 1) ELSE '' END AS uvid,
             CASE WHEN ssp IS NULL THEN NULL WHEN strpos(ssp, '=') > 0 THEN substr(ssp, strpos(ssp, '=') + 1) ELSE '' END AS ss
      FROM f),
s AS (SELECT request_id, uvid, string_split(ss, '_') AS parts FROM v)
SELECT request_id, uvid,
       CASE WHEN regexp_full_match(parts[1], '[0-9]+') THEN parts[1] END AS ssid,
       CASE WHEN regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS sscount,
       CASE WHEN regexp_full_match(parts[3], '[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END AS last_ms
FROM s
"""

BEACONS_TO_DAILY_REPORT_SQL = "WITH bl AS (" + COLLECT_BEACON_LINES_SQL.strip().replace(
    "WITH r AS", "SELECT * FROM (WITH r AS", 1) + """
)), f AS (SELECT request_id, string_split(line, '|') AS f FROM bl),
t AS (SELECT *, string_split(f[15], '_') AS tok FROM f WHERE len(f) = 16),
hits AS (
  SELECT request_id, f[14] AS uvid, tok[1] AS ssid, CAST(tok[3] AS BIGINT) AS sstime, f[16] AS cip,
         DATE '1970-01-01' + CAST(CAST(tok[3] AS BIGINT) // 86400000 AS INTEGER) AS reporttime
  FROM t WHERE len(tok) = 3
    AND regexp_full_match(tok[2], '[0-9]+') AND TRY_CAST(tok[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(tok[3], '[0-9]+') AND TRY_CAST(tok[3] AS BIGINT) IS NOT NULL
    AND f[14] <> '' AND tok[1] <> '' AND f[16] <> ''
), d AS (SELECT reporttime, count(*) AS pv, count(DISTINCT uvid) AS uv, count(DISTINCT ssid) AS vv FROM hits GROUP BY 1)
, ip AS (SELECT day, count(*) AS n FROM (SELECT cip, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
                                         FROM hits GROUP BY cip) GROUP BY day)
, cu AS (SELECT day, count(*) AS n FROM (SELECT uvid, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day
                                         FROM hits GROUP BY uvid) GROUP BY day)
SELECT d.reporttime, CAST(pv AS BIGINT) AS pv, CAST(uv AS BIGINT) AS uv, CAST(vv AS BIGINT) AS vv,
       CAST(coalesce(ip.n, 0) AS BIGINT) AS newip, CAST(coalesce(cu.n, 0) AS BIGINT) AS newcust
FROM d LEFT JOIN ip ON ip.day = d.reporttime LEFT JOIN cu ON cu.day = d.reporttime
"""
