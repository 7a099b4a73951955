"""Laws that tie the jobs together, checked on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from clickflow.operators import hits as H, metrics
from clickflow.plans import cells, traffic
from clickflow.sources.tables import read_table
from tests.compare import data_dir

DIR = data_dir("sf0.01")


@pytest.fixture(scope="module")
def report(spark):
    return {r.reporttime: r for r in traffic.daily_report_from_messages(read_table(spark, DIR, "log_lines")).collect()}


def test_flag_sums_equal_the_report(spark, report):
    sums = {r.reporttime: r for r in metrics.sum_flags_by_day(traffic.hit_metrics(spark, DIR)).collect()}
    assert {d: tuple(r) for d, r in sums.items()} == {d: tuple(r) for d, r in report.items()}


def test_report_invariants(spark, report):
    hits = traffic.parse_log_lines(spark, DIR)
    for r in report.values():
        assert r.newcust <= r.uv <= r.pv and r.vv <= r.pv
    assert sum(r.newip for r in report.values()) == hits.select("cip").distinct().count()
    assert sum(r.newcust for r in report.values()) == hits.select("uvid").distinct().count()


def test_order_and_partitioning_change_nothing(spark, report):
    msgs = read_table(spark, DIR, "log_lines")
    shuffled = msgs.repartition(13).orderBy(F.rand(7))
    again = {r.reporttime: tuple(r) for r in traffic.daily_report_from_messages(shuffled).collect()}
    assert again == {d: tuple(r) for d, r in report.items()}


def test_last_sample_of_each_day_is_the_report(spark, report):
    series = traffic.metric_series(spark, DIR).collect()
    last = {}
    for r in series:
        if r.reporttime not in last or r.sample_time > last[r.reporttime].sample_time:
            last[r.reporttime] = r
    assert {d: tuple(r)[2:] for d, r in last.items()} == {d: tuple(r)[1:] for d, r in report.items()}


def test_first_seen_keys_count_new_keys(spark, report):
    counts = {}
    for r in traffic.first_seen_keys(spark, DIR).collect():
        counts[(r.kind, r.first_day)] = counts.get((r.kind, r.first_day), 0) + 1
    for d, r in report.items():
        assert counts.get(("ip", d), 0) == r.newip and counts.get(("visitor", d), 0) == r.newcust


def test_legacy_and_half_day_bounds(spark, report):
    legacy = {r.reporttime: r for r in traffic.daily_metrics_as_coded(spark, DIR).collect()}
    half = {r.reporttime: r for r in traffic.daily_metrics_half_day(spark, DIR).collect()}
    for d, r in report.items():
        assert legacy[d].pv == r.pv
        assert r.uv <= half[d].uv <= 2 * r.uv and r.vv <= half[d].vv <= 2 * r.vv
    for m in ("uv", "vv", "newip", "newcust"):
        assert sum(getattr(x, m) for x in legacy.values()) >= sum(getattr(x, m) for x in report.values())


def test_counter_steps_end_at_totals(spark):
    totals = {(r.row_key, r.family, r.qualifier): r.total for r in cells.counter_totals(spark, DIR).collect()}
    last = {}
    for r in cells.counter_steps(spark, DIR).collect():
        k = (r.row_key, r.family, r.qualifier)
        if k not in last or r.seq > last[k][0]:
            last[k] = (r.seq, r.value_after)
    assert {k: v for k, (_, v) in last.items()} == {k: totals[k] for k in last}


def test_row_keys_sort_in_time_order(spark):
    keys = traffic.hit_row_keys(spark, DIR).join(traffic.parse_log_lines(spark, DIR), H.MESSAGE_ID)
    rows = [(r.row_key, r.sstime) for r in keys.collect() if len(str(r.sstime)) == 13]
    times = [t for _, t in sorted(rows)]
    assert times == sorted(times)
