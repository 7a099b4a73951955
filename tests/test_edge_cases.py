"""Hand-built rows: parsing, first-visit flags, sessions, zones, URLs, cookies."""

import pytest
from pyspark.sql import functions as F

from clickflow.functions import domains, timefn
from clickflow.operators import collector, flags, hits as H, metrics, sessions
from tests.rows import line, ms, topic

# A log line made up for the test.
VALID = ("http://www.example.com/app/a.jsp|a.jsp|首页|UTF-8|1280x720|24-bit|zh-cn|0|1||0.25||"
         "Mozilla/5.0 (X11; Linux)|90000000000000000001|0000000042_4_1586768400000|0:0:0:0:0:0:0:1")


def test_valid_line_parses(spark):
    row = H.parse_log_lines(topic(spark, [VALID])).collect()[0]
    assert (row.uvid, row.ssid, row.sscount, row.sstime, row.cip) == (
        "90000000000000000001", "0000000042", 4, 1586768400000, "0:0:0:0:0:0:0:1")
    assert str(row.reporttime) == "2020-04-13"


def test_invalid_lines_get_first_reason(spark):
    f = VALID.split("|")
    bad = {
        None: "null_value",
        "": "field_count",
        "|".join(f[:15]): "field_count",
        VALID.replace("首页", "a|b"): "field_count",
        VALID.replace("0000000042_4_1586768400000", "0000000042_4"): "session_token",
        VALID.replace("_1586768400000", "_15867684x0000"): "not_numeric",
        VALID.replace("_4_", "_99999999999_"): "not_numeric",
        VALID.replace("|90000000000000000001|", "||"): "empty_id",
    }
    values = list(bad)
    got = {r.kafka_offset: r.reason for r in H.rejected_log_lines(topic(spark, values)).collect()}
    assert got == {i: bad[v] for i, v in enumerate(values)}
    quoted = VALID.replace("首页", 'say "hi"')
    assert H.parse_log_lines(topic(spark, [quoted])).count() == 1


# (time, uvid, ssid, cip); rows arrive in this order, event_id = offset + 1.
FLAG_ROWS = [
    ("2020-04-13 09:00:00", 1, 1, "10.0.0.12"),
    ("2020-04-13 09:10:00", 1, 1, "10.0.0.12"),
    ("2020-04-13 13:00:00", 1, 2, "10.0.0.12"),
    ("2020-04-13 14:00:00", 2, 3, "10.0.0.1"),
    ("2020-04-13 14:00:00", 2, 3, "10.0.0.1"),
    ("2020-04-14 08:10:00", 3, 4, "10.0.1.7"),
    ("2020-04-14 08:00:00", 3, 4, "10.0.1.7"),
    ("2020-04-14 09:00:00", 1, 5, "10.0.0.12"),
]
DEFAULT = ["1111", "0000", "0100", "1111", "0000", "0000", "1111", "1100"]
AS_CODED = ["1111", "0000", "1100", "1111", "1111", "1111", "1111", "1100"]


def _flag_topic(spark):
    values = [line(str(u).zfill(20), str(s).zfill(10), 0, ms(t), ip) for t, u, s, ip in FLAG_ROWS]
    return topic(spark, values)


def _flags(rows):
    return ["".join(str(r[c]) for c in ("uv", "vv", "newip", "newcust")) for r in sorted(rows, key=lambda r: r.kafka_offset)]


def test_default_flags_and_report(spark):
    hits = H.parse_log_lines(_flag_topic(spark))
    assert _flags(flags.hit_metrics(hits, H.MESSAGE_ID).collect()) == DEFAULT
    report = sorted(tuple(r) for r in metrics.daily_metrics(hits).collect())
    assert [(str(r[0]), *r[1:]) for r in report] == [("2020-04-13", 5, 2, 3, 2, 2), ("2020-04-14", 3, 2, 2, 1, 1)]


def test_as_coded_flags(spark):
    hits = H.parse_log_lines(_flag_topic(spark), extra=("kafka_ts",))
    out = flags.as_coded_flags(hits, ["kafka_ts", *H.MESSAGE_ID])
    assert _flags(out.collect()) == AS_CODED


def test_session_crossing_midnight_counts_on_both_days(spark):
    values = [line("1".zfill(20), "7".zfill(10), i, ms(t), "10.0.0.1")
              for i, t in enumerate(["2020-04-13 23:50:00", "2020-04-14 00:10:00"])]
    report = {str(r.reporttime): r.vv for r in metrics.daily_metrics(H.parse_log_lines(topic(spark, values))).collect()}
    assert report == {"2020-04-13": 1, "2020-04-14": 1}


def test_session_gap_boundary(spark):
    values = [line("1".zfill(20), "1".zfill(10), 0, t, "10.0.0.1") for t in (0, 1_800_000, 3_600_001)]
    out = sessions.sessionize(H.parse_log_lines(topic(spark, values)), H.MESSAGE_ID)
    got = sorted((r.kafka_offset, r.session_start, r.hit_no) for r in out.collect())
    assert got == [(0, 0, 0), (1, 0, 1), (2, 3_600_001, 0)]


def test_report_day_in_zone(spark):
    df = spark.createDataFrame([(ms("2020-12-28 20:00:00"),)], "sstime bigint")
    row = df.select(*timefn.local_day_columns(F.col("sstime"), "Asia/Shanghai")).collect()[0]
    assert str(row.local_day) == "2020-12-29"
    assert row.day_start_ms == ms("2020-12-28 16:00:00")
    assert row.half_day_start_ms == ms("2020-12-28 16:00:00")


def test_page_names_and_domains(spark):
    urls = spark.createDataFrame([("http://h/a/b.jsp",), ("http://h/a/",), ("http://h/b.jsp?x=1/2",), ("plain",)], "url string")
    assert [r.page_name for r in H.with_page_name(urls).collect()] == ["b.jsp", "", "2", "plain"]
    hosts = ["www.example.com", "a.b.example.org", "shop.example.com.cn", "192.0.2.1", "localhost"]
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    got = [r[0] for r in df.select(domains.site_domain(F.col("host"))).collect()]
    assert got == ["example.com", "example.org", "example.com.cn", "192.0.2.1", "localhost"]
    u = spark.createDataFrame([("HTTPS://WWW.Example.COM:8080/x",), ("no-scheme/x",)], "u string")
    assert [r[0] for r in u.select(domains.url_host(F.col("u"))).collect()] == ["www.example.com", ""]


def _requests(spark, queries, cookies=None):
    cookies = cookies or [None] * len(queries)
    rows = [(i, "10.0.0.9", q, c) for i, (q, c) in enumerate(zip(queries, cookies))]
    return spark.createDataFrame(rows, "request_id bigint, remote_addr string, query string, cookie string")


def test_positional_collector_values(spark):
    q = "a=b&a=&a&a=b=c&a=b=&a==b"
    out = collector.beacons_to_lines_positional(_requests(spark, [q, "title=%zz", "x=%E4%BC"])).collect()
    assert [r.line for r in out] == ["b||||b||10.0.0.9"]


def test_keyed_collector(spark):
    # Tracker queries made up for the test, with broken escapes on purpose.
    q = "url=http://h/p?x=1&title=a%26b%7Cc&stat_uv=1&url=second&junk=1&stat_ss=1_0_5"
    out = collector.beacons_to_lines(_requests(spark, [q, "title=%zz", "title=%E4%BC", "title=%E4%BC%9A+x"])).collect()
    lines = {r.request_id: r.line for r in out}
    assert set(lines) == {0, 3}
    f0 = lines[0].split("|")
    assert len(f0) == 16 and f0[0] == "http://h/p?x=1" and f0[2] == "a&b%7Cc" and f0[13] == "1" and f0[15] == "10.0.0.9"
    assert lines[3].split("|")[2] == "会 x"


def test_cookie_identity(spark):
    # Cookie headers made up for the test.
    cookies = ["xar_stat_uv=1; ar_stat_uv=2; ar_stat_ss=0000000042_3_99", None, "ar_stat_uv=; other=1",
               "ar_stat_ss=12_x_5"]
    out = {r.request_id: r for r in collector.cookie_identity(_requests(spark, ["q"] * 4, cookies)).collect()}
    assert (out[0].uvid, out[0].ssid, out[0].sscount, out[0].last_ms) == ("2", "0000000042", 3, 99)
    assert (out[1].uvid, out[1].ssid) == (None, None)
    assert (out[2].uvid, out[2].ssid) == ("", None)
    assert (out[3].ssid, out[3].sscount, out[3].last_ms) == ("12", None, 5)


def test_enrichment_operators(spark):
    from clickflow.operators import enrich

    t = ms("2020-12-28 20:00:00")
    df = spark.createDataFrame([(t, "https://www.shop.example.com.cn/x")], "sstime bigint, url string")
    utc = enrich.with_report_day(df, bucket="half_day").collect()[0]
    assert (str(utc.reporttime), utc.period_start_ms) == ("2020-12-28", ms("2020-12-28 12:00:00"))
    local = enrich.with_report_day(df, tz="Asia/Shanghai").collect()[0]
    assert (str(local.reporttime), local.period_start_ms) == ("2020-12-29", ms("2020-12-28 16:00:00"))
    assert enrich.with_site_domain(df).collect()[0].site_domain == "example.com.cn"


def test_flag_options_match_the_worked_table(spark):
    hits = H.parse_log_lines(_flag_topic(spark), extra=("kafka_ts",))
    half = flags.hit_metrics(hits, H.MESSAGE_ID, bucket="half_day").collect()
    # Event order with half days: the 13:00 hit opens a new visitor period.
    assert _flags(half)[2] == "1100"
    arrival = flags.hit_metrics(hits, H.MESSAGE_ID, bucket="half_day", order="arrival").collect()
    assert _flags(arrival) == AS_CODED


def test_collector_mode_switch_and_enrichment(spark):
    from clickflow.operators import enrich

    # A tracker request and cookie header made up for the test.
    q = "url=http://h/p&title=a%3Db&stat_uv=7&stat_ss=1_0_5"
    req = _requests(spark, [q], ["ar_stat_uv=7; ar_stat_ss=0000000001_2_99"])
    keyed = collector.beacon_lines(req, "keyed").collect()[0].line.split("|")
    positional = collector.beacon_lines(req, "positional").collect()[0].line.split("|")
    assert keyed[2] == "a=b" and positional[1] == ""
    with pytest.raises(ValueError):
        collector.beacon_lines(req, "other")
    ident = enrich.with_cookie_identity(req).collect()[0]
    assert (ident.uvid, ident.ssid, ident.sscount, ident.last_ms) == ("7", "0000000001", 2, 99)
    lines = spark.createDataFrame([(VALID,), (VALID.replace("1280x720", "wide"),)], "value string")
    prof = enrich.with_client_profile(lines).collect()
    assert (prof[0].screen_width, prof[0].screen_height, prof[0].color_depth, prof[0].language) == (1280, 720, 24, "zh-cn")
    assert prof[1].screen_width is None and prof[0].java_enabled == 0 and prof[0].flash_version is None
