"""Versioned-cell rules on hand-built records."""

from pyspark.sql import functions as F

from clickflow.functions.cellbytes import be_int32, be_int64
from clickflow.operators import cells as C
from clickflow.schemas import CELLS


def _cells(spark, rows):
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7] if len(r) > 7 else None, r[8] if len(r) > 8 else None)
            for r in rows]
    return spark.createDataFrame(full, CELLS)


def test_column_delete_hides_up_to_its_time(spark):
    c = _cells(spark, [("r", "f", "q", 10, 1, "put", b"a"), ("r", "f", "q", 20, 2, "put", b"b"),
                       ("r", "f", "q", 30, 3, "put", b"c"), ("r", "f", "q", 20, 4, "delete_column", None)])
    assert [r.ts for r in C.newest_versions(C.live_versions(c), 5).collect()] == [30]
    assert C.raw_versions(c, 5).count() == 4


def test_row_delete_and_later_put(spark):
    c = _cells(spark, [("r", "f", "q", 10, 1, "put", b"a"), ("r", "g", "x", 15, 2, "put", b"b"),
                       ("r", None, None, 15, 3, "delete_row", None), ("r", "f", "q", 16, 4, "put", b"c")])
    live = C.live_versions(c).collect()
    assert [(r.family, r.ts) for r in live] == [("f", 16)]
    assert C.count_rows(c).collect()[0].row_count == 1


def test_equal_ts_later_write_wins(spark):
    c = _cells(spark, [("r", "f", "q", 10, 5, "put", b"late"), ("r", "f", "q", 10, 2, "put", b"early")])
    assert [bytes(r.value) for r in C.live_versions(c).collect()] == [b"late"]


def test_retention_keeps_min_versions(spark):
    c = _cells(spark, [("r", "tmp", "q", t, t, "put", b"v") for t in (10, 20, 30)])
    policy = spark.createDataFrame([("tmp", 5, 1, 1)], "family string, max_versions int, ttl_s bigint, min_versions int")
    kept = C.apply_retention(C.live_versions(c), policy, now_ms=1_000_000)
    assert [r.ts for r in kept.collect()] == [30]


def test_labels(spark):
    rule = [["A", "B"], ["C"]]
    c = _cells(spark, [("r", "f", "q", 10, 1, "put", b"v", None, rule), ("r", "f", "u", 10, 2, "put", b"w")])
    v = C.live_versions(c)
    assert sorted(r.qualifier for r in C.filter_by_labels(v, ["A"]).collect()) == ["u"]
    assert sorted(r.qualifier for r in C.filter_by_labels(v, ["A", "B"]).collect()) == ["q", "u"]
    assert sorted(r.qualifier for r in C.filter_by_labels(v, ["C"]).collect()) == ["q", "u"]


def test_big_endian_decoding(spark):
    df = spark.createDataFrame([(bytes.fromhex("FFFFFFFE"), bytes.fromhex("FFFFFFFFFFFFFFFE"))], "a binary, b binary")
    r = df.select(be_int32(F.col("a")).alias("a"), be_int64(F.col("b")).alias("b"),
                  be_int64(F.col("a")).alias("wrong")).collect()[0]
    assert (r.a, r.b, r.wrong) == (-2, -2, None)


def test_get_rows_with_column_list(spark):
    c = _cells(spark, [("a", "f", "x", 1, 1, "put", b"1"), ("a", "f", "y", 1, 2, "put", b"2"),
                       ("b", "f", "x", 1, 3, "put", b"3")])
    keys = spark.createDataFrame([("a",), ("zz",)], "row_key string")
    rows = C.get_rows(c, keys, ["f:y"]).collect()
    assert [(r.row_key, {k: bytes(v) for k, v in r.columns.items()}) for r in rows] == [("a", {"f:y": b"2"})]


def test_counter_sums_beyond_64_bits_on_the_way(spark):
    base = (-10 & (2**64 - 1)).to_bytes(8, "big")
    c = _cells(spark, [("r", "stat", "pv", 10, 1, "put", base)])
    edits = spark.createDataFrame([("r", "stat", "pv", 11, 2, "incr", 2**63 - 1, None), ("r", "stat", "pv", 12, 3, "incr", 5, None)],
                                  "row_key string, family string, qualifier string, ts long, seq long, kind string, amount long, fragment string")
    assert [r.total for r in C.counter_totals(c, edits).collect()] == [2**63 - 6]


def test_scans_come_back_in_key_order(spark):
    c = _cells(spark, [(k, "f", q, 10, i, "put", b"v") for i, (k, q) in enumerate(
        [("b", "2"), ("d", "1"), ("a", "1"), ("b", "1"), ("c", "1")])])
    current = C.current_versions(c)
    assert [(r.row_key, r.qualifier) for r in C.scan_rows(current, "c", 2, reverse=True).collect()] == [("c", "1"), ("b", "1"), ("b", "2")]
    assert [r.row_key for r in C.scan_rows(current, "b", 2).collect()] == ["b", "b", "c"]


def test_versions_are_reduced_before_markers_are_joined(spark):
    c = _cells(spark, [("r", "f", "q", t, t, "put", b"v") for t in (1, 2, 3)] + [("r", "f", "q", 2, 9, "delete_column", None)])
    assert [(r.ts, r.version) for r in C.newest_live_versions(c, 2).collect()] == [(3, 1)]
    assert C.as_of(C.live_versions(c), 2).count() == 0
    plan = C.current_versions(c)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the join stands above the aggregate
