"""The log topic: Kafka subscription, topic dumps and their message columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.schemas import LOG_TOPIC


def decode_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (partition, offset, timestamp, topic, value bytes) as messages."""
    return raw.select(F.col("partition").cast("int").alias("kafka_partition"),
                      F.col("offset").cast("bigint").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"),
                      F.col("topic"),
                      F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topic`` as a stream of messages.

    Needs the spark-sql-kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return decode_kafka_records(raw)


def read_topic_files(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic dump files (Parquet, message columns) read as a stream.

    Files that appear later are picked up by later micro-batches; the
    checkpoint records which files were read, so none is read twice.
    """
    reader = spark.readStream.schema(LOG_TOPIC).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
