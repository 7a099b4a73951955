"""Operators on a few rows each, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from clickflow.functions.cellbytes import be_int64, utf8_text
from clickflow.operators import cells as C
from clickflow.operators import flags, keyed, metrics
from clickflow.schemas import CELL_EDITS, CELLS

DAY = [dt.date(2026, 3, d) for d in range(1, 6)]
REPORT = "reporttime date, pv int, uv int, vv int, newip int, newcust int"


def puts(spark, *rows):
    """``(row_key, family, qualifier, ts, value)`` written in the order given."""
    return spark.createDataFrame([(*row[:4], seq, "put", row[4], None, None) for seq, row in enumerate(rows, 1)], CELLS)


def rows_of(frame, *columns):
    plain = lambda v: bytes(v) if isinstance(v, bytearray) else v
    return sorted((tuple(plain(r[c]) for c in columns) for r in frame.collect()), key=repr)


def test_column_pages_follow_family_then_qualifier(spark):
    current = C.current_versions(puts(spark, ("r", "g", "a", 1, b"4"), ("r", "f", "b", 1, b"3"), ("r", "f", "a", 9, b"2"),
                                      ("r", "f", None, 1, b"1"), ("s", "f", "z", 1, b"5")))
    page = lambda limit, offset: rows_of(C.page_columns(current, limit, offset), "row_key", "position", "value")
    assert page(2, 0) == [("r", 0, b"1"), ("r", 1, b"2"), ("s", 0, b"5")]
    assert page(2, 1) == [("r", 1, b"2"), ("r", 2, b"3")]
    assert page(5, 4) == []


def test_fragments_written_after_the_value_are_appended_in_order(spark):
    cells = puts(spark, ("r", "f", "q", 1, b"old"), ("r", "f", "q", 2, "é".encode()), ("s", "f", "q", 1, b"kept"))
    edits = spark.createDataFrame(
        [("r", "f", "q", 3, 12, "append", None, "c"), ("r", "f", "q", 9, 11, "append", None, " b"),
         ("r", "f", "q", 3, 0, "append", None, "before the value"), ("r", "f", "q", 3, 13, "incr", 5, None),
         ("t", "f", "q", 3, 14, "append", None, "new"), ("t", "f", "q", 3, 15, "append", None, "")], CELL_EDITS)
    assert rows_of(C.append_values(cells, edits), "row_key", "value") == [("r", "é bc"), ("t", "new")]


def test_time_ranges_are_half_open(spark):
    cells = puts(spark, *[("r", "f", "q", ts, b"v") for ts in (9, 10, 19, 20)])
    times = lambda *bounds: [ts for ts, in rows_of(C.in_time_range(cells, *bounds).select(F.format_string("%02d", "ts").alias("ts")), "ts")]
    assert times(10, 20) == ["10", "19"]
    assert times(None, 10) == ["09"] and times(20, None) == ["20"]
    assert len(times(None, None)) == 4 and times(10, 10) == []


def test_cell_predicates_and_labels(spark):
    cells = puts(spark, ("ab", "f", "q1", 1, b"b"), ("ab", "f", "r1", 1, b"b"), ("b", "f", "q1", 1, b"b"), ("ab", "f", "q2", 1, b"a"))
    chosen = F.col("row_key").startswith("a") & F.col("qualifier").startswith("q") & (F.col("value") >= F.lit(b"b"))
    assert rows_of(C.filter_cells(cells, chosen), "row_key", "qualifier") == [("ab", "q1")]
    labelled = C.relabel(C.relabel(cells, chosen, [["A", "B"], ["C"]]), F.col("qualifier") == "r1", [["D"]])
    assert rows_of(labelled, "row_key", "qualifier", "visibility") == [
        ("ab", "q1", [["A", "B"], ["C"]]), ("ab", "q2", None), ("ab", "r1", [["D"]]), ("b", "q1", None)]


def test_values_are_decoded_per_column_and_cut(spark):
    cells = puts(spark, ("r", "stat", "pv", 1, (-7 & (1 << 64) - 1).to_bytes(8, "big")), ("r", "info", "pv", 1, "größer".encode()),
                 ("r", "info", "x", 1, b""), ("r", "info", "bad", 1, b"\xff"))
    decoded = C.decode_values(cells, {"stat:pv": be_int64}, utf8_text, 3)
    assert rows_of(decoded, "family", "qualifier", "text") == [
        ("info", "bad", None), ("info", "pv", "grö"), ("info", "x", ""), ("stat", "pv", "-7")]


def test_rows_are_put_as_cells_and_the_later_write_wins(spark):
    rows = spark.createDataFrame([(1, 7, "new", None), (2, 7, "newer", None), (1, 8, None, 30), (3, None, "no key", 1)],
                                 "seq long, id long, name string, age int")
    columns = {"name": F.encode("name", "UTF-8"), "age": F.encode(F.col("age").cast("string"), "UTF-8")}
    assert rows_of(C.put_rows(rows, "id", "info", columns, ts=5), "row_key", "family", "qualifier", "ts", "value", "seq") == [
        ("7", "info", "name", 5, b"newer", 2), ("8", "info", "age", 5, b"30", 1)]


def test_last_valid_line_of_a_key_is_loaded(spark):
    lines = ["7 Ann 30", "7 Bea 31", "7 Cy x", "8  30", "9 Dee 5 more", "07 Eve -1", "", " Fay 3", "5 Gus 99999999999", "6\tHal 3"]
    frame = spark.createDataFrame([*enumerate(lines)], "line_no long, line string")
    assert rows_of(keyed.load_keyed_rows(frame, ["line_no"]), "id", "name", "age") == [("07", "Eve", -1), ("7", "Bea", 31), ("8", "", 30)]


def test_reports_are_added_and_compared_by_day(spark):
    stored = spark.createDataFrame([(DAY[0], 5, 1, 1, 1, 1), (DAY[0], 5, 1, 1, 1, 1), (DAY[1], 3, 1, 1, 0, 0), (DAY[3], 0, 0, 0, 0, 0)], REPORT)
    other = spark.createDataFrame([(DAY[0], 10, 2, 2, 2, 2), (DAY[1], 3, 1, 1, 0, 1), (DAY[2], 1, 1, 1, 1, 1)], REPORT)
    assert rows_of(metrics.accumulate_daily(stored, other), "reporttime", *metrics.METRICS) == [
        (DAY[0], 20, 4, 4, 4, 4), (DAY[1], 6, 2, 2, 0, 1), (DAY[2], 1, 1, 1, 1, 1), (DAY[3], 0, 0, 0, 0, 0)]
    assert rows_of(metrics.reconcile(stored, other), "reporttime", "stored_pv", "stored_newcust", "rebuilt_pv", "rebuilt_newcust") == [
        (DAY[1], 3, 0, 3, 1), (DAY[2], None, None, 1, 1)]


def test_newest_samples_come_oldest_first(spark):
    series = spark.createDataFrame([(dt.datetime(2026, 3, 1, h), h, 2, 3, 4, 5) for h in (9, 7, 11, 8)],
                                   "sample_time timestamp, pv long, uv long, vv long, newip long, newcust long")
    assert rows_of(metrics.recent_samples(series, 2), "position", "payload") == [(1, "[9,2,3,4,5]"), (2, "[11,2,3,4,5]")]
    assert metrics.recent_samples(series.limit(0)).count() == 0


def test_batch_is_judged_against_history_first(spark):
    hits = "id long, sstime long, reporttime date, uvid string, ssid string, cip string"
    seen = spark.createDataFrame([(0, 1, DAY[0], "u", "s", "ip1"), (0, 2, DAY[1], "v", "t", "ip2")], hits)
    batch = spark.createDataFrame([
        (1, 10, DAY[1], "u", "s", "ip3"),   # the visitor came on an earlier day only
        (2, 11, DAY[1], "u", "s", "ip3"),   # all of it repeated
        (3, 12, DAY[1], "v", "t2", "ip1"),  # the visitor came that day, in another session
        (4, 13, DAY[2], "w", "t", "ip4")], hits)
    assert rows_of(flags.flags_against_history(batch, seen, ["id"]), "id", *flags.FLAGS) == [
        (1, *flagged(uv=1, vv=1, newip=1)), (2, *flagged()), (3, *flagged(vv=1)), (4, *flagged(uv=1, vv=1, newip=1, newcust=1))]


def flagged(**ones):
    return [ones.get(name, 0) for name in flags.FLAGS]
