"""Streams that emit a key once: per day (visitors, sessions) or ever (addresses, visitors)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators import hits as H


def stream_hits(messages: DataFrame) -> DataFrame:
    """Valid hits of a message stream (copies of a message are not merged here)."""
    return H.valid_hits(messages, [*H.MESSAGE_ID, "kafka_ts"])


def daily_firsts(hits: DataFrame, key: str) -> DataFrame:
    """Each (reporttime, key) once, in append mode, late hits included.

    Streaming de-duplication keeps every key seen in the state store (RocksDB
    spills to local disk and is checkpointed), so no hit is dropped for being
    late and a restart emits nothing twice.
    """
    return hits.select("reporttime", key).dropDuplicates(["reporttime", key])


def new_key_rows(hits: DataFrame, key: str) -> DataFrame:
    """Streaming aggregate per ``key``: earliest arrival, and first and last batch seen.

    ``current_timestamp()`` is the micro-batch's own timestamp (recorded in the
    offset log, so a replayed batch gets the same value).  In update mode every
    key touched by a batch is emitted with its new aggregate; it is new exactly
    when it was first seen in that same batch.  Plain JVM aggregation with a
    map-side partial aggregate, so a hot address costs one row per task.
    """
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "sstime")).alias("_first")
    return (hits.withColumn("_batch_ts", F.current_timestamp())
            .groupBy(key)
            .agg(first, F.min("_batch_ts").alias("_seen_first"), F.max("_batch_ts").alias("_seen_last")))


def start_new_keys(hits: DataFrame, key: str, sink: str, checkpoint: str, trigger: dict | None = None):
    """Emit each value of ``key`` once ever, at its first hit in arrival order.

    Each micro-batch writes its new keys to ``sink/batch_id=N`` (a plain
    overwrite of that folder), so a replayed batch neither loses nor repeats a
    key.  The output is append-only: a key is never written again.
    """
    from clickflow.streaming.ingest import DEFAULT_TRIGGER

    def run_batch(updates: DataFrame, batch_id: int) -> None:
        fresh = updates.where(F.col("_seen_first") == F.col("_seen_last"))
        (fresh.select(key, F.col("_first.kafka_ts").alias("first_kafka_ts"),
                      F.col("_first.sstime").alias("first_sstime"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    return (new_key_rows(hits, key).writeStream.outputMode("update").foreachBatch(run_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())
