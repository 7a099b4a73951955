"""Property tests: random inputs against plain-Python implementations of the same rules."""

import re
from collections import defaultdict
from urllib.parse import unquote_to_bytes

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators import collector, hits as H, metrics
from tests.rows import line, topic

KEYS = collector.BEACON_KEYS
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Query fragments, made up for the test: valid and broken escapes, bytes that are
# not UTF-8 on their own, separators inside values, and non-ASCII text.
FRAGMENTS = st.sampled_from(["a", "Z", "1", " ", "+", "|", "é", "会", "%20", "%26", "%7C", "%2B", "%C3%A9",
                             "%E4%BC%9A", "%F0%9F%98%80", "%E4%BC", "%C3", "%80", "%FF", "%ED%A0%80", "%C0%AF",
                             "%", "%4", "%zz", "=", "&"])
VALUES = st.lists(FRAGMENTS, max_size=5).map("".join)
PIECE = st.tuples(st.sampled_from(list(KEYS) + ["junk", "xurl", ""]), st.booleans(), VALUES)
QUERIES = st.lists(PIECE, max_size=8).map(lambda ps: "&".join(k + ("=" + v if eq else "") for k, eq, v in ps))


def _strict_decode(raw: str):
    if re.search("%(?![0-9A-Fa-f]{2})", raw):
        return None
    try:
        return unquote_to_bytes(raw.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _expected_line(query: str, addr: str):
    values = {}
    for piece in query.split("&"):
        name, eq, value = piece.partition("=")
        values.setdefault(name, value if eq else "")
    out = []
    for k in KEYS:
        d = _strict_decode(values.get(k, ""))
        if d is None:
            return None
        out.append(d.replace("|", "%7C"))
    return "|".join(out) + "|" + addr


@SETTINGS
@given(st.lists(QUERIES, min_size=1, max_size=20))
def test_keyed_lines_match_python(spark, queries):
    rows = [(i, "10.0.0.9", q, None) for i, q in enumerate(queries)]
    df = spark.createDataFrame(rows, "request_id bigint, remote_addr string, query string, cookie string")
    got = {r.request_id: r.line for r in collector.beacons_to_lines(df).collect()}
    want = {i: _expected_line(q, "10.0.0.9") for i, q in enumerate(queries)}
    assert got == {i: v for i, v in want.items() if v is not None}


HITS = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 6), st.integers(0, 4),
                          st.integers(0, 3 * 86_400_000 // 600_000)), min_size=1, max_size=40)


@SETTINGS
@given(HITS, st.lists(st.integers(0, 39), max_size=6))
def test_daily_report_matches_brute_force(spark, rows, copies):
    values = [line(f"u{u}", f"s{s}", 0, t * 600_000, f"10.0.0.{c}") for u, s, c, t in rows]
    msgs = topic(spark, values)
    extra = [i for i in copies if i < len(values)]
    if extra:  # redelivered copies: same partition, offset and text
        msgs = msgs.unionByName(msgs.where(msgs.kafka_offset.isin(extra)))
    got = {str(r.reporttime): tuple(r)[1:] for r in
           metrics.daily_metrics(H.valid_hits(msgs), event_key=msgs.kafka_offset.cast("string")).collect()}
    day = lambda t: str(__import__("datetime").date(1970, 1, 1) + __import__("datetime").timedelta(days=t * 600_000 // 86_400_000))
    want = defaultdict(lambda: [0, set(), set(), 0, 0])
    first_ip, first_uv = {}, {}
    for u, s, c, t in rows:
        w = want[day(t)]
        w[0] += 1
        w[1].add(u)
        w[2].add(s)
        first_ip[c] = min(first_ip.get(c, t), t)
        first_uv[u] = min(first_uv.get(u, t), t)
    for t in first_ip.values():
        want[day(t)][3] += 1
    for t in first_uv.values():
        want[day(t)][4] += 1
    expected = {d: (w[0], len(w[1]), len(w[2]), w[3], w[4]) for d, w in want.items()}
    assert got == expected
    for pv, uv, vv, newip, newcust in got.values():
        assert newcust <= uv <= pv and vv <= pv
