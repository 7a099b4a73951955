"""Physical plans: pruning, pushdown, partition filters and no Python in batch jobs."""

import datetime as dt
import tempfile

import pytest
from clickflow.plans import cells, collector, keyed, traffic
from clickflow.sources.tables import read_table
from clickflow.sources.topic import decode_kafka_records
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [
    (traffic, "parse_log_lines"), (traffic, "hit_metrics_as_coded"), (traffic, "session_summaries"),
    (traffic, "prior_hit_counts"), (traffic, "site_domains"), (traffic, "client_profiles"),
    
    (collector, "beacon_lines_positional"), (collector, "cookie_identity"),
    (cells, "latest_cell_versions"), (cells, "counter_steps"), (cells, "append_values"),
    (cells, "cells_visible_to"), (keyed, "keyed_range_read"),
])
def test_batch_plans_stay_in_the_jvm(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_report_reads_only_needed_columns(spark):
    df = traffic.daily_report_from_messages(read_table(spark, data_dir("sf0.001"), "log_lines"))
    plan = _plan(df)
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,value:string>" in plan
    assert plan.count("Exchange") <= 3


def test_kafka_records_decode_to_messages(spark):
    raw = spark.createDataFrame(
        [(b"k", bytearray("a|b".encode()), "site_hits", 3, 42, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    row = decode_kafka_records(raw).collect()[0]
    assert (row.kafka_partition, row.kafka_offset, row.topic, row.value) == (3, 42, "site_hits", "a|b")
