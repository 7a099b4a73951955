"""Reports on engagement: session lengths, paths through the site, audience and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.logline import CE, COL, FV, JE, LG, SCR, field
from clickflow.operators import audience, hits as H, sessions
from clickflow.plans.traffic import HITS_SQL, IDS, SESSION_SUMMARIES_SQL, hits_of, session_summaries
from clickflow.sources.tables import read_table

ATTRIBUTES = {"scr": SCR, "col": COL, "lg": LG, "je": JE, "ce": CE, "fv": FV}


def page_url() -> Column:
    """The URL of a hit without query and fragment."""
    return F.substring_index(F.substring_index("url", "?", 1), "#", 1)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily number of rebuilt sessions per length bucket."""
    return sessions.session_length_histogram(session_summaries(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors go from one page (URL without query and fragment) to another."""
    hits = hits_of(spark, data_dir, reuse=True, columns=["uvid", "sstime", "url"])
    pages = hits.select(*IDS, "uvid", "sstime", page_url().alias("page"))
    return sessions.page_transitions(sessions.sessionize(pages, IDS))


def audience_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and visitors per screen size, colour depth, language, Java, cookie and Flash setting."""
    line = F.col("value")
    settings = {name: field(line, i) for name, i in ATTRIBUTES.items()}
    settings["lg"] = F.lower(settings["lg"])
    messages = read_table(spark, data_dir, "log_lines").withColumns(settings)
    hits = H.parse_log_lines(messages, extra=tuple(ATTRIBUTES), columns=["uvid", "reporttime"])
    return audience.audience_report(hits, list(ATTRIBUTES))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of new visitors and how many come back, over stored history and the topic."""
    return audience.visitor_retention(_seen(spark, data_dir))


def paged_sessions(spark: SparkSession, data_dir: str, page: Column) -> DataFrame:
    """The topic's hits with their sessions and ``page``, written once for jobs that read them several times."""
    hits = hits_of(spark, data_dir, reuse=True, columns=["uvid", "sstime", "url", "reporttime"])
    return sessions.sessionize(hits.withColumn("page", page).drop("url"), IDS).checkpoint()


def conversion_funnel(spark: SparkSession, data_dir: str, pages: tuple[str, ...] = ("index.jsp", "deals.jsp", "cart.jsp")) -> DataFrame:
    """Daily number of sessions that go through ``pages`` (file names, on any host) in turn, and where they stop."""
    return sessions.conversion_funnel(paged_sessions(spark, data_dir, F.substring_index(page_url(), "/", -1)), list(pages))


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, entries, exits, bounces and time spent per page and day."""
    return sessions.page_engagement(paged_sessions(spark, data_dir, page_url()))


def _seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and days of the stored history and the topic.  Copies of a message are not merged."""
    stored = H.history_to_hits(read_table(spark, data_dir, "hit_history")).select("uvid", "reporttime")
    return stored.unionByName(H.valid_hits(read_table(spark, data_dir, "log_lines")).select("uvid", "reporttime"))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors of each day, and of the 7 and 30 days that end with it."""
    return audience.rolling_visitors(_seen(spark, data_dir), [1, 7, 30])


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page the ten others that its visitors share most."""
    hits = H.valid_hits(read_table(spark, data_dir, "log_lines")).select("uvid", page_url().alias("page"))
    return audience.related_pages(hits).select("page", "rank", "related_page", "common_visitors", "similarity")


# --- reference SQL (DuckDB) ---------------------------------------------------

SESSION_LENGTH_HISTOGRAM_SQL = f"""
SELECT reporttime, CASE WHEN hits = 1 THEN '1' WHEN hits BETWEEN 2 AND 5 THEN '2-5'
                        WHEN hits BETWEEN 6 AND 20 THEN '6-20' ELSE '21+' END AS bucket, count(*) AS sessions
FROM ({SESSION_SUMMARIES_SQL}) GROUP BY ALL
"""

PAGE_TRANSITIONS_SQL = HITS_SQL + """
, g AS (SELECT *, regexp_extract(url, '^[^?#]*') AS page,
               sstime - lag(sstime) OVER v AS gap, lag(regexp_extract(url, '^[^?#]*')) OVER v AS prev
        FROM hits WINDOW v AS (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset))
, n AS (SELECT *, sum(CASE WHEN gap <= 1800000 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) AS sn FROM g)
SELECT prev AS from_page, page AS to_page, count(*) AS steps, count(DISTINCT (uvid, sn)) AS sessions
FROM n WHERE gap <= 1800000 GROUP BY ALL
"""

AUDIENCE_REPORT_SQL = HITS_SQL + """
, a AS (SELECT reporttime, uvid, unnest(['scr', 'col', 'lg', 'je', 'ce', 'fv']) AS attribute,
               unnest([fields[5], fields[6], lower(fields[7]), fields[8], fields[9], fields[10]]) AS value FROM hits)
SELECT reporttime, attribute, value, count(*) AS hits, count(DISTINCT uvid) AS visitors FROM a GROUP BY ALL
"""

VISITOR_RETENTION_SQL = HITS_SQL + """
, hp AS (SELECT string_split(row_key, '_') AS k FROM hit_history)
, seen AS (SELECT uvid, sstime FROM hits
           UNION ALL SELECT k[2], CAST(k[1] AS BIGINT) FROM hp
           WHERE len(k) = 5 AND regexp_full_match(k[1], '[0-9]+') AND TRY_CAST(k[1] AS BIGINT) IS NOT NULL)
, w AS (SELECT uvid, CAST(date_trunc('week', DATE '1970-01-01' + CAST(sstime // 86400000 AS INTEGER)) AS DATE) AS week
        FROM seen)
, c AS (SELECT uvid, min(week) AS cohort_week FROM w GROUP BY uvid)
, s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(DISTINCT uvid) AS visitors,
       any_value(cohort_size) AS cohort_size
FROM w JOIN c USING (uvid) JOIN s USING (cohort_week) GROUP BY ALL
"""

_PAGED_SQL = HITS_SQL + """
, g AS (SELECT *, regexp_extract(url, '^[^?#]*') AS page,
               CASE WHEN sstime - lag(sstime) OVER v <= 1800000 THEN 0 ELSE 1 END AS opens
        FROM hits WINDOW v AS (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset))
, n AS (SELECT *, sum(opens) OVER (PARTITION BY uvid ORDER BY sstime, kafka_partition, kafka_offset) AS sn FROM g)
, o AS (SELECT *, row_number() OVER s AS rn, lead(sstime) OVER s - sstime AS stay
        FROM n WINDOW s AS (PARTITION BY uvid, sn ORDER BY sstime, kafka_partition, kafka_offset))
"""

CONVERSION_FUNNEL_SQL = _PAGED_SQL + """
, p AS (SELECT uvid, sn, rn, sstime, string_split(page, '/')[-1] AS name FROM o)
, s1 AS (SELECT uvid, sn, min(sstime) AS start, min(rn) FILTER (name = 'index.jsp') AS a FROM p GROUP BY ALL)
, s2 AS (SELECT uvid, sn, min(rn) AS b FROM p JOIN s1 USING (uvid, sn) WHERE name = 'deals.jsp' AND rn > a GROUP BY ALL)
, s3 AS (SELECT uvid, sn, min(rn) AS c FROM p JOIN s2 USING (uvid, sn) WHERE name = 'cart.jsp' AND rn > b GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(start // 86400000 AS INTEGER) AS reporttime, count(*) AS sessions,
       count(a) AS step_1, count(b) AS step_2, count(c) AS step_3
FROM s1 LEFT JOIN s2 USING (uvid, sn) LEFT JOIN s3 USING (uvid, sn) GROUP BY 1
"""

PAGE_ENGAGEMENT_SQL = _PAGED_SQL + """
SELECT reporttime, page, count(*) AS views, count(*) FILTER (rn = 1) AS entries, count(*) FILTER (stay IS NULL) AS exits,
       count(*) FILTER (rn = 1 AND stay IS NULL) AS bounces, CAST(coalesce(sum(stay), 0) AS BIGINT) AS time_ms
FROM o GROUP BY ALL
"""

ROLLING_ACTIVE_VISITORS_SQL = HITS_SQL + """
, hp AS (SELECT string_split(row_key, '_') AS k FROM hit_history)
, seen AS (SELECT DISTINCT uvid, reporttime AS day FROM hits
           UNION SELECT k[2], DATE '1970-01-01' + CAST(CAST(k[1] AS BIGINT) // 86400000 AS INTEGER) FROM hp
           WHERE len(k) = 5 AND regexp_full_match(k[1], '[0-9]+') AND TRY_CAST(k[1] AS BIGINT) IS NOT NULL)
SELECT d.day AS reporttime, count(DISTINCT uvid) FILTER (s.day = d.day) AS active_1,
       count(DISTINCT uvid) FILTER (s.day > d.day - 7) AS active_7, count(DISTINCT uvid) AS active_30
FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day <= d.day AND s.day > d.day - 30 GROUP BY d.day
"""

RELATED_PAGES_SQL = HITS_SQL + """
, v AS (SELECT DISTINCT uvid, regexp_extract(url, '^[^?#]*') AS page FROM hits)
, c AS (SELECT page, count(*) AS n FROM v GROUP BY page)
, p AS (SELECT a.page, b.page AS related_page, count(*) AS common_visitors FROM v a JOIN v b USING (uvid)
        WHERE a.page <> b.page GROUP BY ALL)
, r AS (SELECT p.*, common_visitors / (x.n + y.n - common_visitors) AS similarity
        FROM p JOIN c x ON x.page = p.page JOIN c y ON y.page = p.related_page)
SELECT page, CAST(rank AS INTEGER) AS rank, related_page, common_visitors, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related_page) AS rank FROM r) WHERE rank <= 10
"""
