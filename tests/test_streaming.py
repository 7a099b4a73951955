"""Streams over several files, with a stop and restart, later copies and a replay.

The topic dump is staged as files in arrival order; the run processes the first
files, stops, then resumes from its checkpoint after more files (and a file of
redelivered copies of already-processed messages) appear.  The final results
must equal the batch results over the whole topic.
"""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickflow.plans import collector as collector_plan, streams
from clickflow.sources.tables import read_table
from clickflow.sources.topic import read_topic_files
from clickflow.streaming import collector, firsts
from tests.compare import assert_same, data_dir, duck
from tests.rows import line, ms, topic

ONCE = {"availableNow": True}
SCALE = "sf0.01"


@pytest.fixture(scope="module")
def staged():
    """Four arrival-ordered topic files plus a file of copies of file one."""
    src = os.path.join(data_dir(SCALE), "log_lines.parquet")
    table = pq.read_table(src).sort_by([("kafka_ts", "ascending")])
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    folder = tempfile.mkdtemp(prefix="topic-")
    parts = [table.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return folder, parts


def _drop(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def _run(start):
    q = start()
    q.awaitTermination()


@pytest.fixture(scope="module")
def con():
    return duck(data_dir(SCALE))


def test_first_key_streams_across_restart(spark, staged, con):
    _, parts = staged
    folder, base = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="out-")
    _drop(folder, "part-0.parquet", parts[0])

    def start(kind):
        hits = firsts.stream_hits(read_topic_files(spark, folder, max_files_per_trigger=1))
        if kind == "ip":
            return firsts.start_new_keys(hits, "cip", f"{base}/ip", f"{base}/ck-ip", ONCE)
        return (firsts.daily_firsts(hits, "uvid").writeStream.format("parquet").option("path", f"{base}/{kind}")
                .option("checkpointLocation", f"{base}/ck-{kind}").trigger(**ONCE).start())

    for kind in ("ip", "visitor"):
        _run(lambda: start(kind))
    for i in (1, 2, 3):
        _drop(folder, f"part-{i}.parquet", parts[i])
    _drop(folder, "part-4-copies.parquet", parts[0].slice(0, 200))
    for kind in ("ip", "visitor"):
        _run(lambda: start(kind))
    ips = spark.read.schema("cip string, first_kafka_ts timestamp, first_sstime bigint, batch_id int") \
        .parquet(f"{base}/ip").select("cip", "first_kafka_ts", "first_sstime")
    assert_same(ips, con, streams.STREAM_NEW_IPS_SQL)
    visitors = spark.read.schema("reporttime date, uvid string").parquet(f"{base}/visitor")
    assert_same(visitors, con, streams.STREAM_DAILY_FIRST_VISITORS_SQL)


def test_collector_stream_restart(spark, con):
    src = os.path.join(data_dir(SCALE), "beacon_requests.parquet")
    table = pq.read_table(src).sort_by([("received_at", "ascending")])
    half = table.num_rows // 2
    folder, base = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="out-")
    _drop(folder, "a.parquet", table.slice(0, half))

    def start():
        reqs = collector.read_request_files(spark, folder, max_files_per_trigger=1)
        return collector.start_collector(reqs, f"{base}/index", f"{base}/ck", "parquet", ONCE)

    _run(start)
    _drop(folder, "b.parquet", table.slice(half))
    _run(start)
    out = spark.read.schema("request_id bigint, line string").parquet(f"{base}/index")
    assert_same(out, con, collector_plan.COLLECT_BEACON_LINES_SQL)


def test_partition_hours_behind_loses_no_message(spark):
    import datetime as dt

    from clickflow.schemas import LOG_TOPIC
    from clickflow.streaming.sessions import distinct_stream_messages

    folder, base = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="out-")
    for n, hour in enumerate((20, 21, 3, 3)):  # made-up messages; the last is a copy
        row = (min(n, 2), 7, dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc), "site_hits", "x")
        spark.createDataFrame([row], LOG_TOPIC).write.mode("append").parquet(folder)
        _run(lambda: distinct_stream_messages(read_topic_files(spark, folder)).writeStream.format("parquet")
             .option("path", f"{base}/out").option("checkpointLocation", f"{base}/ck").trigger(**ONCE).start())
    assert spark.read.schema(LOG_TOPIC).parquet(f"{base}/out").count() == 3


def test_text_folder_reads_each_file_once(spark):
    from clickflow.sources.text import read_text_stream

    folder, base = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="out-")
    lines = [f"line {i}" for i in range(30)] + ["", "", "line 3"]
    for n, chunk in enumerate([lines[:10], lines[10:25], lines[25:]]):
        with open(os.path.join(folder, f"f{n}.txt"), "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in chunk))
        if n == 1:
            continue

        def start():
            return (read_text_stream(spark, folder, max_files_per_trigger=1).writeStream.format("parquet")
                    .option("path", f"{base}/out").option("checkpointLocation", f"{base}/ck")
                    .trigger(**ONCE).start())
        _run(start)
    got = sorted(r.value for r in spark.read.schema("value string").parquet(f"{base}/out").collect())
    assert got == sorted(lines)


def _made_up_hits(spark, offsets):
    return topic(spark, [line("1", "1", 0, ms("2026-03-02T10:00:00") + i, f"10.0.0.{i}") for i in range(10)]).where(
        F.col("kafka_offset").isin(*offsets))
