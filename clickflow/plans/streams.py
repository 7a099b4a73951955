"""Streaming jobs run over the topic dump of a data folder.

Each job reads its table as a file stream (``availableNow``: everything present,
in as many micro-batches as the files allow, then stop), writes to a fresh
sink and checkpoint under the shared folder, and returns the sink read back.
In production the same functions take ``clickflow.sources.topic.read_topic``
and the default 5-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import hits as H
from clickflow.operators.ingest import read_history
from clickflow.plans.collector import COLLECT_BEACON_LINES_SQL
from clickflow.plans.traffic import HITS_SQL, READ_LOG_TOPIC_SQL
from clickflow.schemas import DAILY_METRICS
from clickflow.session import work_path
from clickflow.sources.tables import read_table, stream_table
from clickflow.streaming import collector, firsts, ingest, report

ONCE = {"availableNow": True}


def _run_to_parquet(stream: DataFrame, name: str) -> DataFrame:
    spark = stream.sparkSession
    base = work_path(spark, "streams", name, fresh=True)
    q = (stream.writeStream.format("parquet").option("path", f"{base}/out")
         .option("checkpointLocation", f"{base}/checkpoint").outputMode("append")
         .trigger(**ONCE).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{base}/out")


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_lines")


def stream_ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed into a day-partitioned history; returns the history."""
    base = work_path(spark, "streams", "ingest", fresh=True)
    q = ingest.start_ingest(_topic(spark, data_dir), f"{base}/history", f"{base}/quarantine",
                            f"{base}/checkpoint", ONCE)
    q.awaitTermination()
    return read_history(spark, f"{base}/history")


def stream_daily_first_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (day, visitor) once, from the topic stream."""
    return _run_to_parquet(firsts.daily_firsts(firsts.stream_hits(_topic(spark, data_dir)), "uvid"), "first_visitors")


def stream_daily_first_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (day, session) once, from the topic stream."""
    return _run_to_parquet(firsts.daily_firsts(firsts.stream_hits(_topic(spark, data_dir)), "ssid"), "first_sessions")


def _run_new_keys(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    base = work_path(spark, "streams", f"new_{key}", fresh=True)
    q = firsts.start_new_keys(firsts.stream_hits(_topic(spark, data_dir)), key, f"{base}/out",
                              f"{base}/checkpoint", ONCE)
    q.awaitTermination()
    schema = f"{key} string, first_kafka_ts timestamp, first_sstime bigint, batch_id int"
    return spark.read.schema(schema).parquet(f"{base}/out").select(key, "first_kafka_ts", "first_sstime")


def stream_new_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client address once ever, at its first arrival."""
    return _run_new_keys(spark, data_dir, "cip")


def stream_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor once ever, at its first arrival."""
    return _run_new_keys(spark, data_dir, "uvid")


def stream_collect_beacon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker requests streamed into published log lines (text) with a request index."""
    base = work_path(spark, "streams", "collector", fresh=True)
    requests = stream_table(spark, data_dir, "beacon_requests")
    text = collector.start_collector(requests, f"{base}/lines", f"{base}/checkpoint-lines", "text", ONCE)
    index = collector.start_collector(requests, f"{base}/index", f"{base}/checkpoint-index", "parquet", ONCE)
    text.awaitTermination()
    index.awaitTermination()
    return spark.read.schema("request_id bigint, line string").parquet(f"{base}/index")


def stream_publish_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker requests streamed into messages of the log topic; returns the published messages."""
    base = work_path(spark, "streams", "publisher", fresh=True)
    messages = collector.topic_messages(stream_table(spark, data_dir, "beacon_requests"))
    collector.start_publisher(messages, f"{base}/checkpoint", "parquet", {"path": f"{base}/topic"},
                              ONCE).awaitTermination()
    return spark.read.schema(messages.schema).parquet(f"{base}/topic")


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report kept current from the topic stream over stored history and totals."""
    base = work_path(spark, "streams", "report", fresh=True)
    history = H.history_to_hits(read_table(spark, data_dir, "hit_history"))
    q = report.start_daily_report(_topic(spark, data_dir), history, read_table(spark, data_dir, "daily_report"),
                                  f"{base}/state", f"{base}/report", f"{base}/quarantine",
                                  f"{base}/checkpoint", ONCE)
    q.awaitTermination()
    return spark.read.schema(DAILY_METRICS).parquet(f"{base}/report")


def stream_read_log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as a stream, one row per message, copies dropped."""
    from clickflow.streaming.sessions import distinct_stream_messages

    msgs = distinct_stream_messages(_topic(spark, data_dir)).select(*H.MESSAGE_ID, "kafka_ts", "value")
    return _run_to_parquet(msgs, "topic")




# --- reference SQL (DuckDB): the final result each stream must reach ----------


STREAM_INGEST_HISTORY_SQL = HITS_SQL + """
SELECT kafka_partition, kafka_offset,
       CAST(sstime AS VARCHAR) || '_' || uvid || '_' || ssid || '_' || cip || '_' || CAST(kafka_offset % 100 AS VARCHAR) AS row_key,
       url, urlname, uvid, ssid, sscount, sstime, cip, reporttime
FROM hits
"""

STREAM_DAILY_FIRST_VISITORS_SQL = HITS_SQL + "SELECT DISTINCT reporttime, uvid FROM hits"

STREAM_DAILY_FIRST_SESSIONS_SQL = HITS_SQL + "SELECT DISTINCT reporttime, ssid FROM hits"

STREAM_NEW_IPS_SQL = HITS_SQL + """
SELECT cip, arg_min(kafka_ts, (kafka_ts, kafka_partition, kafka_offset)) AS first_kafka_ts,
       arg_min(sstime, (kafka_ts, kafka_partition, kafka_offset)) AS first_sstime
FROM hits GROUP BY cip
"""

STREAM_NEW_VISITORS_SQL = HITS_SQL + """
SELECT uvid, arg_min(kafka_ts, (kafka_ts, kafka_partition, kafka_offset)) AS first_kafka_ts,
       arg_min(sstime, (kafka_ts, kafka_partition, kafka_offset)) AS first_sstime
FROM hits GROUP BY uvid
"""

STREAM_COLLECT_BEACON_LINES_SQL = COLLECT_BEACON_LINES_SQL

STREAM_PUBLISH_LOG_TOPIC_SQL = f"""
SELECT request_id, 'site_hits' AS topic, line AS value FROM ({COLLECT_BEACON_LINES_SQL})
"""

STREAM_READ_LOG_TOPIC_SQL = READ_LOG_TOPIC_SQL

STREAM_DAILY_REPORT_SQL = HITS_SQL + """
, hp AS (SELECT string_split(row_key, '_') AS k FROM hit_history)
, hh AS (SELECT k[2] AS uvid, k[3] AS ssid, k[4] AS cip,
                DATE '1970-01-01' + CAST(CAST(k[1] AS BIGINT) // 86400000 AS INTEGER) AS reporttime
         FROM hp WHERE len(k) = 5 AND regexp_full_match(k[1], '[0-9]+') AND TRY_CAST(k[1] AS BIGINT) IS NOT NULL)
, rows AS (
  SELECT reporttime, pv, uv, vv, newip, newcust FROM daily_report
  UNION ALL SELECT reporttime, count(*), 0, 0, 0, 0 FROM hits GROUP BY reporttime
  UNION ALL SELECT reporttime, 0, count(DISTINCT uvid), 0, 0, 0 FROM hits h
            WHERE NOT EXISTS (SELECT 1 FROM hh WHERE hh.uvid = h.uvid AND hh.reporttime = h.reporttime) GROUP BY reporttime
  UNION ALL SELECT reporttime, 0, 0, count(DISTINCT ssid), 0, 0 FROM hits h
            WHERE NOT EXISTS (SELECT 1 FROM hh WHERE hh.ssid = h.ssid AND hh.reporttime = h.reporttime) GROUP BY reporttime
  UNION ALL SELECT day, 0, 0, 0, count(*), 0 FROM (
            SELECT cip, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day FROM hits
            WHERE cip NOT IN (SELECT cip FROM hh) GROUP BY cip) GROUP BY day
  UNION ALL SELECT day, 0, 0, 0, 0, count(*) FROM (
            SELECT uvid, DATE '1970-01-01' + CAST(min(sstime) // 86400000 AS INTEGER) AS day FROM hits
            WHERE uvid NOT IN (SELECT uvid FROM hh) GROUP BY uvid) GROUP BY day
)
SELECT reporttime, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(vv) AS BIGINT) AS vv,
       CAST(sum(newip) AS BIGINT) AS newip, CAST(sum(newcust) AS BIGINT) AS newcust
FROM rows GROUP BY reporttime
"""
