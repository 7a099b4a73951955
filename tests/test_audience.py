"""Engagement reports: independent SQL over the tables, and small cases worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickflow.operators import audience as A, sessions
from clickflow.plans import audience
from tests.compare import assert_same, data_dir, duck

CASES = {
    "session_length_histogram": audience.SESSION_LENGTH_HISTOGRAM_SQL,
    "page_transitions": audience.PAGE_TRANSITIONS_SQL,
    "audience_report": audience.AUDIENCE_REPORT_SQL,
    "visitor_retention": audience.VISITOR_RETENTION_SQL,
    "conversion_funnel": audience.CONVERSION_FUNNEL_SQL,
    "page_engagement": audience.PAGE_ENGAGEMENT_SQL,
    "rolling_active_visitors": audience.ROLLING_ACTIVE_VISITORS_SQL,
    "related_pages": audience.RELATED_PAGES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name):
    df = getattr(audience, name)(spark, data_dir("sf0.01"))
    assert assert_same(df, duck(data_dir("sf0.01")), CASES[name]) > 0


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_page_transitions_across_blocks(spark, block):
    rows = [("v", 0, i, p) for i, p in enumerate("abaab")] + [("v", 9, 0, "a"), ("w", 0, 0, "a"), ("w", 0, 1, "b")]
    df = spark.createDataFrame(rows, "uvid string, session_start bigint, hit_no int, page string")
    got = {(r.from_page, r.to_page): (r.steps, r.sessions) for r in sessions.page_transitions(df, block=block).collect()}
    assert got == {("a", "b"): (3, 2), ("b", "a"): (1, 1), ("a", "a"): (1, 1)}


def test_retention_by_hand(spark):
    day = dt.date(2026, 3, 1)  # a Sunday
    rows = [("a", day), ("a", day), ("a", day + dt.timedelta(1)), ("b", day), ("c", day + dt.timedelta(7)),
            ("a", day + dt.timedelta(15)), ("d", None)]
    got = A.visitor_retention(spark.createDataFrame(rows, "uvid string, reporttime date")).orderBy("cohort_week", "weeks_later")
    monday = dt.date(2026, 2, 23)
    assert [tuple(r) for r in got.collect()] == [
        (monday, 0, 2, 2), (monday, 1, 1, 2), (monday, 3, 1, 2), (monday + dt.timedelta(7), 0, 1, 1)]


def test_histogram_bucket_edges(spark):
    df = spark.createDataFrame([(n,) for n in (1, 2, 5, 6, 20, 21, 900)], "hits bigint").withColumn(
        "reporttime", F.to_date(F.lit("2026-03-01")))
    got = {r.bucket: r.sessions for r in sessions.session_length_histogram(df).collect()}
    assert got == {"1": 1, "2-5": 2, "6-20": 2, "21+": 2}


def test_funnel_by_hand(spark):
    paths = ["cart index cart deals", "deals cart index", "index x deals x cart index deals", "x", "index index"]
    rows = [(f"v{i}", 86_400_000 * (i // 4), n, p) for i, path in enumerate(paths) for n, p in enumerate(path.split())]
    df = spark.createDataFrame(rows, "uvid string, session_start bigint, hit_no int, page string")
    got = sessions.conversion_funnel(df, ["index", "deals", "cart"]).orderBy("reporttime").collect()
    assert [tuple(r) for r in got] == [(dt.date(1970, 1, 1), 4, 3, 2, 1), (dt.date(1970, 1, 2), 1, 1, 0, 0)]


def test_rolling_visitors_by_hand(spark):
    rows = [("a", dt.date(2026, 3, d)) for d in (1, 1, 3, 20)] + [("b", dt.date(2026, 3, 7)), ("c", dt.date(2026, 3, 8)), ("c", None)]
    got = A.rolling_visitors(spark.createDataFrame(rows, "uvid string, reporttime date"), [1, 7]).orderBy("reporttime").collect()
    assert [(r.reporttime.day, r.active_1, r.active_7) for r in got] == [(1, 1, 1), (3, 1, 1), (7, 1, 2), (8, 1, 3), (20, 1, 1)]


def test_related_pages_by_hand(spark):
    visits = {"a": "xyz", "b": "xy", "c": "xz", "d": "w"}
    df = spark.createDataFrame([(v, p) for v, pages in visits.items() for p in pages * 2], "uvid string, page string")
    got = {(r.page, r.rank): (r.related_page, r.common_visitors, round(r.similarity, 3)) for r in A.related_pages(df, n=1).collect()}
    assert got == {("x", 1): ("y", 2, 0.667), ("y", 1): ("x", 2, 0.667), ("z", 1): ("x", 2, 0.667)}
