"""Fixed schemas of the inputs and outputs (no inference anywhere)."""

from pyspark.sql import types as T

# One message of the log topic as a consumer receives it.
LOG_TOPIC = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One raw tracker request as the collector receives it.
BEACON_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("remote_addr", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("cookie", T.StringType()),
])

# The stored hit history: time-first composite key and five cells.
HIT_HISTORY = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlname", T.StringType()),
    T.StructField("uvid", T.StringType()),
    T.StructField("ssid", T.StringType()),
    T.StructField("cip", T.StringType()),
])

DAILY_REPORT = T.StructType([
    T.StructField("reporttime", T.DateType()),
    T.StructField("pv", T.IntegerType()),
    T.StructField("uv", T.IntegerType()),
    T.StructField("vv", T.IntegerType()),
    T.StructField("newip", T.IntegerType()),
    T.StructField("newcust", T.IntegerType()),
])

KEYED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STUDENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

STUDENT_SAVES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ttl_ms", T.LongType()),
    T.StructField("visibility", T.ArrayType(T.ArrayType(T.StringType()))),
])

CELL_EDITS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("fragment", T.StringType()),
])

FAMILY_POLICY = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
    T.StructField("ttl_s", T.LongType()),
    T.StructField("min_versions", T.IntegerType()),
])

TABLES = {
    "log_lines": LOG_TOPIC,
    "beacon_requests": BEACON_REQUESTS,
    "hit_history": HIT_HISTORY,
    "daily_report": DAILY_REPORT,
    "keyed_lines": KEYED_LINES,
    "students": STUDENTS,
    "student_saves": STUDENT_SAVES,
    "cells": CELLS,
    "cell_edits": CELL_EDITS,
    "family_policy": FAMILY_POLICY,
}

METRICS = ("pv", "uv", "vv", "newip", "newcust")

# The published daily report: one row per day, the five metrics as bigint.
DAILY_METRICS = T.StructType([T.StructField("reporttime", T.DateType())]
                             + [T.StructField(m, T.LongType()) for m in METRICS])

# The 16 pipe-separated fields of a log line, in order.
LOG_FIELDS = ("url", "urlname", "title", "chset", "scr", "col", "lg", "je", "ce",
              "fv", "cnv", "ref", "uagent", "stat_uv", "stat_ss", "cip")
