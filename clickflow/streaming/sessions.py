"""A table of visitor sessions that is current after every micro-batch, however late hits arrive.

The table is kept as changes, one folder per batch: new and changed sessions, and the ones that a
late hit merged into another.  A batch reads the stored sessions near its own hit times only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import hits as H
from clickflow.operators.ingest import message_spans, offset_ranges
from clickflow.operators.runs import Runs
from clickflow.operators.sessions import SESSION_GAP_MS
from clickflow.streaming.ingest import start_batches

HIT = "struct<sstime: bigint, kafka_partition: int, kafka_offset: bigint, url: string>"
CHANGES = f"uvid string, session_start bigint, session_end bigint, hits bigint, first {HIT}, last {HIT}, removed boolean, batch_id bigint"
MESSAGES = "kafka_partition int, kafka_offset bigint"
HIT_COLUMNS = [*H.MESSAGE_ID, "uvid", "sstime", "url"]
TIME_RANGES = 64


def distinct_stream_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies (same partition and offset) of a message.

    The ids seen stay in the state store for good: with a watermark, a partition that lags
    behind the others would lose its messages.
    """
    return messages.dropDuplicates(["kafka_partition", "kafka_offset"])


def session_pieces(hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Hits of one visitor within the same stretch of ``gap_ms``, folded to one row.

    They always belong to one session, so even a monitoring probe leaves a task as a few rows a day.
    """
    hit = F.struct("sstime", *H.MESSAGE_ID, "url")
    return (hits.groupBy("uvid", F.floor(F.col("sstime") / F.lit(gap_ms)).alias("_stretch"))
            .agg(F.count(F.lit(1)).alias("hits"), F.min(hit).alias("first"), F.max(hit).alias("last"))
            .select("uvid", F.col("first.sstime").alias("session_start"), F.col("last.sstime").alias("session_end"),
                    "hits", "first", "last"))


def merge_sessions(stored: DataFrame, pieces: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """The changes that new ``pieces`` make to ``stored`` sessions: merged ones, and ``removed`` ones.

    Sessions and pieces of a visitor are joined where at most ``gap_ms`` lies between them.  A visitor
    has few of them a day, whatever its number of hits.
    """
    rows = stored.withColumn("_new", F.lit(False)).unionByName(pieces.withColumn("_new", F.lit(True)))
    by_start = Window.partitionBy("uvid").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (F.col("session_start") - reached > F.lit(gap_ms))
    numbered = rows.withColumn("_opens", opens.cast("int")).withColumn(
        "_session", F.sum("_opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    session = Window.partitionBy("uvid", "_session")
    whole = {"_touched": F.max("_new"), "_start": F.min("session_start"), "session_end": F.max("session_end"), "hits": F.sum("hits"),
             "first": F.min("first"), "last": F.max("last")}
    # The row that opens a session stands for all of it, so the rows are shuffled and sorted once for both kinds of change.
    removed = ~F.col("_new") & (F.col("session_start") > F.col("_start"))
    return (numbered.withColumns({name: value.over(session) for name, value in whole.items()})
            .withColumn("removed", removed).where("_touched and (_opens = 1 or removed)")
            .select("uvid", "session_start", "session_end", "hits", "first", "last", "removed"))


def newest_sessions(changes: DataFrame) -> DataFrame:
    """The last change of every session, removals included."""
    rest = [c for c in changes.columns if c not in ("uvid", "session_start", "batch_id")]
    newest = F.max_by(F.struct("batch_id", *rest), "batch_id").alias("_n")
    return (changes.groupBy("uvid", "session_start").agg(newest)
            .select("uvid", "session_start", *[F.col(f"_n.{c}").alias(c) for c in ["batch_id", *rest]]))


def time_ranges(hits: DataFrame) -> list[Row]:
    """``low`` and ``high`` hit times in at most ``TIME_RANGES`` + 1 stretches of equal length."""
    low, high = hits.agg(F.min("sstime"), F.max("sstime")).first()
    if low is None:
        return []
    stretch = F.floor((F.col("sstime") - F.lit(low)) / F.lit((high - low) // TIME_RANGES + 1))
    return hits.groupBy(stretch).agg(F.min("sstime").alias("low"), F.max("sstime").alias("high")).collect()


def near(ranges: list[Row], gap_ms: int) -> Column:
    """Whether a stored session could join a hit within ``ranges``; the scan skips files and row groups by it.

    A session's later changes cover its earlier ones, so none passes without the last.
    """
    return F.expr(" or ".join(f"(session_end >= {r.low - gap_ms} and session_start <= {r.high + gap_ms})" for r in ranges))


def update_sessions(batch: DataFrame, batch_id: int, store: str, gap_ms: int = SESSION_GAP_MS) -> None:
    """Bring the session table in ``store`` up to date with one micro-batch of hits.

    Everything is judged against earlier batches only, so a replayed batch writes the same again.
    """
    spark = batch.sparkSession
    changes, messages = Runs(spark, f"{store}/sessions", CHANGES), Runs(spark, f"{store}/messages", MESSAGES)
    # Earlier batches are committed by now and will not run again, so they can be folded.
    changes.fold(lambda rows: newest_sessions(rows).orderBy("session_end"), before=batch_id)
    messages.fold(lambda rows: rows.orderBy(*H.MESSAGE_ID), before=batch_id)
    hits = batch.select(*HIT_COLUMNS).persist()
    try:
        known = messages.read(messages.spans(batch_id))
        if spans := message_spans(hits):
            known = known.where(offset_ranges(spans))
        # Copies within the batch are merged where the join has put them, without a shuffle of their own.
        new = hits.join(known, H.MESSAGE_ID, "left_anti").distinct()
        pieces = session_pieces(new, gap_ms).persist()
        stored = changes.read(changes.spans(batch_id))
        if ranges := time_ranges(hits):
            stored = stored.where(near(ranges, gap_ms))
        stored = newest_sessions(stored.join(pieces.select("uvid"), "uvid", "left_semi")).where("not removed")
        found = merge_sessions(stored.drop("removed", "batch_id"), pieces, gap_ms).withColumn("batch_id", F.lit(batch_id).cast("long"))
        changes.write(found.sortWithinPartitions("session_end"), batch_id, batch_id)
        messages.write(hits.select(*H.MESSAGE_ID).sortWithinPartitions(*H.MESSAGE_ID), batch_id, batch_id)
        pieces.unpersist()
    finally:
        hits.unpersist()


def start_session_table(hits: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                        gap_ms: int = SESSION_GAP_MS) -> StreamingQuery:
    """Keep the session table in ``store`` current from a stream of hits."""
    # A batch arrives with every column of the stream worked out, so the others are dropped before.
    return start_batches(hits.select(*HIT_COLUMNS), lambda batch, i: update_sessions(batch, i, store, gap_ms), checkpoint, trigger)


def current_sessions(spark: SparkSession, store: str, *unread: str) -> DataFrame:
    """The sessions of all hits received so far, without the columns ``unread``."""
    changes = Runs(spark, f"{store}/sessions", CHANGES)
    return newest_sessions(changes.read(changes.spans()).drop(*unread)).where("not removed")


def session_table(spark: SparkSession, store: str) -> DataFrame:
    """All sessions of the hits received so far, open ones included.

    Read it at any time: uvid, session_start, session_end, hits, first_url, last_url.
    """
    return current_sessions(spark, store).select(
        "uvid", "session_start", "session_end", "hits", F.col("first.url").alias("first_url"), F.col("last.url").alias("last_url"))


def closed_sessions(spark: SparkSession, store: str) -> DataFrame:
    """One row per session once the input has ended, when no hit can change it any more."""
    return current_sessions(spark, store, "first", "last").select("uvid", "session_start", "session_end", "hits")
