"""Log-topic jobs against independent DuckDB SQL at sf0.01."""

import pytest

from clickflow.plans import traffic
from tests.compare import assert_same, data_dir, duck

CASES = {
    "parse_log_lines": traffic.PARSE_LOG_LINES_SQL,
    "rejected_log_lines": traffic.REJECTED_LOG_LINES_SQL,
    "read_log_topic": traffic.READ_LOG_TOPIC_SQL,
    "daily_traffic_report": traffic.DAILY_TRAFFIC_REPORT_SQL,
    "daily_metrics_half_day": traffic.DAILY_METRICS_HALF_DAY_SQL,
    "hit_metrics": traffic.HIT_METRICS_SQL,
    "hit_metrics_as_coded": traffic.HIT_METRICS_AS_CODED_SQL,
    "daily_metrics_as_coded": traffic.DAILY_METRICS_AS_CODED_SQL,
    "prior_hit_counts": traffic.PRIOR_HIT_COUNTS_SQL,
    "first_seen_keys": traffic.FIRST_SEEN_KEYS_SQL,
    "sessionize_hits": traffic.SESSIONIZE_HITS_SQL,
    "session_summaries": traffic.SESSION_SUMMARIES_SQL,
    "session_hit_numbers": traffic.SESSION_HIT_NUMBERS_SQL,
    "metric_series": traffic.METRIC_SERIES_SQL,
    "dashboard_samples": traffic.DASHBOARD_SAMPLES_SQL,
    "page_names": traffic.PAGE_NAMES_SQL,
    "hit_row_keys": traffic.HIT_ROW_KEYS_SQL,
    "report_day_in_zone": traffic.REPORT_DAY_IN_ZONE_SQL,
    "client_profiles": traffic.CLIENT_PROFILES_SQL,
    "site_domains": traffic.SITE_DOMAINS_SQL,
    "accumulate_report": traffic.ACCUMULATE_REPORT_SQL,
    "page_traffic_hourly": traffic.PAGE_TRAFFIC_HOURLY_SQL,
    "referrer_sites_daily": traffic.REFERRER_SITES_DAILY_SQL,
}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, con, name):
    df = getattr(traffic, name)(spark, data_dir("sf0.01"))
    assert assert_same(df, con, CASES[name]) > 0
