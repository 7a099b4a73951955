"""Sessions rebuilt from hit times, and numbering of logged sessions.

A visitor's session opens at its first hit and at every hit that comes more
than ``gap_ms`` after the visitor's previous hit; a gap of exactly ``gap_ms``
continues it.

Skew: a monitoring probe is one visitor with a large share of all hits, often in
one endless session.  Rows are therefore processed per (visitor, time bucket).
The previous hit of a bucket's first row, the number of hits before the
bucket, and the latest session opening before the bucket all come from small
per-bucket summaries (one row per visitor and bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import utc_date
from clickflow.functions.timefn import HOUR_MS
from clickflow.operators.prefix import row_buckets, running_before

SESSION_GAP_MS = 1_800_000


def sessionize(hits: DataFrame, ids: list[str], visitor: str = "uvid", time: str = "sstime",
               gap_ms: int = SESSION_GAP_MS, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``session_start`` (time of the session's first hit) and ``hit_no`` (0-based).

    Event order within a visitor is (``time``, ``ids``); ``ids`` must be unique.
    """
    order = [time, *ids]
    b = "_b"
    df = hits.withColumn(b, row_buckets(hits, time, bucket_ms))
    per_bucket = Window.partitionBy(visitor).orderBy(b)
    summary = (df.groupBy(visitor, b)
               .agg(F.max(time).alias("_bmax"), F.count(F.lit(1)).alias("_bn"))
               .select(visitor, b,
                       F.lag("_bmax").over(per_bucket).alias("_prev_bucket_max"),
                       F.coalesce(F.sum("_bn").over(per_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                                  F.lit(0)).alias("_before")))
    w = Window.partitionBy(visitor, b).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.coalesce(F.lag(time).over(w), F.col("_prev_bucket_max"))
    opened = (df.join(summary, [visitor, b], "left")
              .withColumn("_opens", prev.isNull() | (F.col(time) - prev > F.lit(gap_ms)))
              .withColumn("_idx", F.col("_before") + F.row_number().over(w) - 1))
    opened = (opened
              .withColumn("_open_ms", F.max(F.when(F.col("_opens"), F.col(time))).over(upto))
              .withColumn("_open_idx", F.max(F.when(F.col("_opens"), F.col("_idx"))).over(upto)))
    carry = (opened.groupBy(visitor, b)
             .agg(F.max(F.when(F.col("_opens"), F.col(time))).alias("_bo_ms"),
                  F.max(F.when(F.col("_opens"), F.col("_idx"))).alias("_bo_idx"))
             .select(visitor, b,
                     F.max("_bo_ms").over(per_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_c_ms"),
                     F.max("_bo_idx").over(per_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_c_idx")))
    out = opened.join(carry, [visitor, b], "left")
    return (out
            .withColumn("session_start", F.coalesce("_open_ms", "_c_ms"))
            .withColumn("hit_no", (F.col("_idx") - F.coalesce("_open_idx", "_c_idx")).cast("int"))
            .select(*hits.columns, "session_start", "hit_no"))


def session_summaries(sessionized: DataFrame, ids: list[str], visitor: str = "uvid",
                      time: str = "sstime", url: str = "url") -> DataFrame:
    """One row per (visitor, session_start): end, length, hits, entry and exit pages.

    A grouped aggregate with min/max of (time, ids, url) structs: partial
    aggregation keeps even an endless probe session cheap.
    """
    ev = F.struct(F.col(time), *[F.col(c) for c in ids], F.col(url).alias("_url"))
    return (sessionized.groupBy(visitor, "session_start")
            .agg(F.max(time).alias("session_end"), F.count(F.lit(1)).alias("hits"),
                 F.min(ev).alias("_first"), F.max(ev).alias("_last"))
            .select(visitor, "session_start", "session_end",
                    (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
                    "hits", F.col("_first._url").alias("first_url"), F.col("_last._url").alias("last_url"),
                    F.date_from_unix_date(F.floor(F.col("session_start") / F.lit(86_400_000)).try_cast("int"))
                    .alias("reporttime")))


def session_hit_numbers(hits: DataFrame, ids: list[str], keys: tuple[str, ...] = ("uvid", "ssid"),
                        time: str = "sstime", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``hit_no``: 0-based position of a hit among hits with the same ``keys``."""
    bucket = row_buckets(hits, time, bucket_ms)
    out = running_before(hits, list(keys), bucket, [time, *ids], F.lit(1), "count", "hit_no")
    return out.withColumn("hit_no", F.col("hit_no").cast("int"))


def session_length_histogram(summaries: DataFrame) -> DataFrame:
    """Sessions per start day and length bucket: 1 hit, 2-5, 6-20, 21 or more."""
    n = F.col("hits")
    bucket = F.when(n == 1, "1").when(n <= 5, "2-5").when(n <= 20, "6-20").otherwise("21+")
    return summaries.groupBy("reporttime", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def page_transitions(sessionized: DataFrame, page: str = "page", visitor: str = "uvid",
                     block: int = 10_000) -> DataFrame:
    """Steps from one page straight to the next within a session, per pair of pages.

    Sessions are counted from one row per pair and session.
    """
    steps = hit_steps(sessionized, [page], visitor, block).select(
        visitor, "session_start", F.col(f"from.{page}").alias("from_page"), F.col(f"to.{page}").alias("to_page"))
    per_session = steps.groupBy("from_page", "to_page", visitor, "session_start").agg(F.count(F.lit(1)).alias("_steps"))
    return per_session.groupBy("from_page", "to_page").agg(F.sum("_steps").alias("steps"),
                                                           F.count(F.lit(1)).alias("sessions"))


def conversion_funnel(sessionized: DataFrame, steps: list[str], page: str = "page", visitor: str = "uvid") -> DataFrame:
    """Sessions per start day, and how many of them visit ``steps`` in turn, other pages between or not.

    Of each session one row per step goes on: its earliest hit on the step's page after the step before.
    """
    session = [visitor, "session_start"]
    reached = sessionized.where("hit_no = 0").select(*session, F.lit(-1).alias("_at"))
    found = reached.select("session_start", F.lit(0).alias("_step"))
    for number, step in enumerate(steps, 1):
        visits = sessionized.where(F.col(page) == step).select(*session, "hit_no")
        reached = (visits.join(reached, session).where(F.col("hit_no") > F.col("_at"))
                   .groupBy(*session).agg(F.min("hit_no").alias("_at")))
        found = found.unionByName(reached.select("session_start", F.lit(number).alias("_step")))
    counts = [F.count_if(F.col("_step") == i).alias(f"step_{i}" if i else "sessions") for i in range(len(steps) + 1)]
    return found.groupBy(utc_date(F.col("session_start")).alias("reporttime")).agg(*counts)


def hit_steps(sessionized: DataFrame, columns: list[str], visitor: str = "uvid", block: int = 10_000) -> DataFrame:
    """Steps from one hit straight to the next within a session: ``from`` and ``to``, structs of ``columns``.

    A session is cut into blocks of ``block`` consecutive hits, and the last hit of each block is repeated at
    the head of the next, so an endless session is spread over many tasks.
    """
    own = F.floor(F.col("hit_no") / F.lit(block))
    blocks = F.when((F.col("hit_no") + 1) % block == 0, F.array(own, own + 1)).otherwise(F.array(own))
    dealt = sessionized.select(visitor, "session_start", "hit_no", F.struct(*columns).alias("to"), F.explode(blocks).alias("_block"))
    w = Window.partitionBy(visitor, "session_start", "_block").orderBy("hit_no")
    return dealt.select(visitor, "session_start", F.lag("to").over(w).alias("from"), "to").where("from is not null")


def page_engagement(sessionized: DataFrame, page: str = "page", time: str = "sstime", day: str = "reporttime") -> DataFrame:
    """Views, session entries, exits and bounces of each page per day, and the time until the next hit.

    Every hit but a session's last has one step to the next, so exits are views less steps, and bounces are
    entries less steps from a first hit.
    """
    n = lambda c: c.cast("long")
    steps = hit_steps(sessionized, [day, page, time, "hit_no"])
    leaves = steps.select(F.col(f"from.{day}").alias(day), F.col(f"from.{page}").alias(page), n(F.lit(0)).alias("views"), n(F.lit(0)).alias("entries"),
                          n(F.lit(-1)).alias("exits"), n(F.when(F.col("from.hit_no") == 0, -1).otherwise(0)).alias("bounces"),
                          (F.col(f"to.{time}") - F.col(f"from.{time}")).alias("time_ms"))
    first = n(F.col("hit_no") == 0)
    views = sessionized.select(day, page, n(F.lit(1)).alias("views"), first.alias("entries"), n(F.lit(1)).alias("exits"), first.alias("bounces"),
                               n(F.lit(0)).alias("time_ms"))
    return views.unionByName(leaves).groupBy(day, page).agg(
        *[F.sum(c).alias(c) for c in ("views", "entries", "exits", "bounces", "time_ms")])
