"""Streaming collector: tracker requests to log lines in a text sink or the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.collector import beacons_to_lines
from clickflow.schemas import BEACON_REQUESTS
from clickflow.streaming.ingest import DEFAULT_TRIGGER


def read_request_files(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BEACON_REQUESTS).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_collector(requests: DataFrame, sink: str, checkpoint: str, fmt: str = "text",
                    trigger: dict | None = None) -> StreamingQuery:
    """Publish one line per decodable request.

    With ``fmt='text'`` only the line is written; ``fmt='parquet'`` keeps the
    request id beside it.  The file sink commits each batch in its metadata
    log, so a restart neither loses nor repeats a line.
    """
    lines = beacons_to_lines(requests)
    if fmt == "text":
        lines = lines.select("line")
    return (lines.writeStream.format(fmt).option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def topic_messages(requests: DataFrame, topic: str = "site_hits") -> DataFrame:
    """One topic message per decodable request: ``topic``, the line as ``value``, and its request."""
    return beacons_to_lines(requests).select("request_id", F.lit(topic).alias("topic"), F.col("line").alias("value"))


def start_publisher(messages: DataFrame, checkpoint: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Publish ``topic_messages`` to the log topic.

    The Kafka sink (``options={"kafka.bootstrap.servers": ...}``) reads the columns
    ``topic`` and ``value``; it may repeat the messages of a batch that failed midway.
    A file sink (``fmt="parquet"``, ``options={"path": ...}``) repeats none.
    """
    return (messages.writeStream.format(fmt).options(**(options or {}))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())
