"""Batch ingest of the log topic into the day-partitioned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.ingest import ingest, read_history
from clickflow.plans.streams import STREAM_INGEST_HISTORY_SQL
from clickflow.session import dataset_key, work_path
from clickflow.sources.tables import read_table


def ingest_log_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid hits appended to the history (once per message), invalid ones quarantined."""
    base = work_path(spark, "stores", dataset_key(data_dir))
    ingest(read_table(spark, data_dir, "log_lines"), f"{base}/history", f"{base}/quarantine")
    return read_history(spark, f"{base}/history")


# Reference SQL (DuckDB): the history holds exactly the parsed hits with their keys.
INGEST_LOG_HISTORY_SQL = STREAM_INGEST_HISTORY_SQL
