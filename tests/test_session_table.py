"""The live session table after every batch, against the batch sessions of the input so far."""

import os
import random

from clickflow.operators import hits as H, sessions as S
from clickflow.sources.topic import read_topic_files
from clickflow.streaming import sessions as live
from clickflow.streaming.firsts import stream_hits
from tests.rows import line, topic

MINUTE = 60_000


def batch_sessions(spark, messages):
    hits = H.parse_log_lines(messages)
    rows = S.session_summaries(S.sessionize(hits, H.MESSAGE_ID), H.MESSAGE_ID)
    return sorted(map(tuple, rows.select("uvid", "session_start", "session_end", "hits", "first_url", "last_url").collect()))


def table(spark, store):
    return sorted(map(tuple, live.session_table(spark, store).collect()))


def made_up_messages(spark):
    """Hits of three visitors in no order, one of them busy, with some at equal times and one broken line."""
    rng = random.Random(8)
    lines = [line(rng.choice(["1", "2", "7", "7", "7"]), "5", 0, 1_772_323_200_000 + rng.choice([rng.randrange(3000), 30 * i]) * MINUTE,
                  "1.2.3.4", url=f"http://www.example.com/{i}.jsp") for i in range(160)]
    return topic(spark, ["broken", *lines])


def test_table_is_current_after_every_batch(spark, tmp_path):
    messages = made_up_messages(spark)
    folder, store = str(tmp_path / "topic"), str(tmp_path / "store")
    start = lambda: live.start_session_table(stream_hits(read_topic_files(spark, folder)), store, str(tmp_path / "ck"), {"availableNow": True})
    for until in (20, 21, 60, 110, 161):  # each batch brings some copies of earlier messages
        seen = messages.where(f"kafka_offset < {until}")
        seen.where(f"kafka_offset >= {until - 60}").coalesce(1).write.mode("append").parquet(folder)
        start().awaitTermination()  # a restart from the checkpoint
        assert table(spark, store) == batch_sessions(spark, seen)


def test_merging_shuffles_the_sessions_once(spark):
    pieces = live.session_pieces(H.valid_hits(made_up_messages(spark)))
    stored = spark.createDataFrame(pieces.collect(), pieces.schema)
    plan = live.merge_sessions(stored, stored)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(uvid") == 1, plan


def test_batches_hold_only_what_sessions_need(spark, tmp_path, monkeypatch):
    found = []
    monkeypatch.setattr(live, "update_sessions", lambda batch, *_: found.append(batch.columns))
    made_up_messages(spark).write.parquet(f"{tmp_path}/topic")
    hits = stream_hits(read_topic_files(spark, f"{tmp_path}/topic"))
    live.start_session_table(hits, f"{tmp_path}/store", f"{tmp_path}/ck", {"availableNow": True}).awaitTermination()
    assert found == [["kafka_partition", "kafka_offset", "uvid", "sstime", "url"]]


def test_late_hit_joins_two_sessions(spark, tmp_path):
    store = str(tmp_path)
    at = lambda minutes: topic(spark, [line("9", "1", 0, m * MINUTE, "1.2.3.4", url=f"u{m}") for m in minutes])
    live.update_sessions(H.valid_hits(at([0, 50])), 0, store)
    assert [r[1:4] for r in table(spark, store)] == [(0, 0, 1), (50 * MINUTE, 50 * MINUTE, 1)]
    live.update_sessions(H.valid_hits(at([0, 50, 25])), 1, store)
    assert table(spark, store) == [("9", 0, 50 * MINUTE, 3, "u0", "u50")]


def test_replayed_and_unfinished_batches_change_nothing(spark, tmp_path):
    hits, store = H.valid_hits(made_up_messages(spark)), str(tmp_path)
    parts = [hits.where(f"kafka_offset % 10 = {i}") for i in range(10)]
    for i, part in enumerate(parts):  # more batches than are folded into one
        live.update_sessions(part, i, store)
    expected = batch_sessions(spark, made_up_messages(spark))
    assert table(spark, store) == expected
    live.update_sessions(parts[9], 9, store)
    assert table(spark, store) == expected
    os.remove(tmp_path / "sessions" / "9-9" / "_SUCCESS")  # as if the last batch had crashed while writing
    assert table(spark, store) == batch_sessions(spark, made_up_messages(spark).where("kafka_offset % 10 < 9"))
    live.update_sessions(parts[9], 9, store)
    assert table(spark, store) == expected
    assert len(live.Runs(spark, f"{store}/sessions", live.CHANGES).spans()) == 3
