"""Per-hit first-visit flags and prior-hit counts.

A naive design probes history once per hit ("is there an earlier hit with this
key?").  Here each question becomes one set operation over all hits:

* ``first_hit_flags``: the first hit of every key is found with a grouped
  ``min(struct(order...))`` (partial aggregation, so a hot key costs one row per
  task), and the flags are joined back on the hit's own unique id.  No window
  is partitioned by a hot key, and the join key is unique on both sides.
* ``prior_hit_counts`` and the as-coded flags need running aggregates per key;
  they use the bucketed prefix scan of ``clickflow.operators.prefix``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.timefn import DAY_MS, HOUR_MS, half_day_period
from clickflow.operators.prefix import row_buckets, running_before

FLAGS = ("uv", "vv", "newip", "newcust")
# Partition keys of each flag: per day for uv and vv, over all days for the others.
FLAG_KEYS = {
    "uv": ("reporttime", "uvid"),
    "vv": ("reporttime", "ssid"),
    "newip": (None, "cip"),
    "newcust": (None, "uvid"),
}


def _flag_specs(flag_keys: dict[str, tuple[str | None, str]]) -> Column:
    return F.array(*[F.struct(F.lit(name).alias("flag"),
                              (F.col(day) if day else F.lit(None).cast("date")).alias("day"),
                              F.col(key).cast("string").alias("key"))
                     for name, (day, key) in flag_keys.items()])


def first_hit_flags(hits: DataFrame, ids: list[str], order: list[str] | None = None,
                    flag_keys: dict[str, tuple[str | None, str]] = FLAG_KEYS,
                    seen: DataFrame | None = None) -> DataFrame:
    """Add a 0/1 column per flag: 1 for exactly one hit per key, its first.

    ``ids`` must identify a hit uniquely; ``order`` (default ``sstime``) then
    ``ids`` give the event order, so ties on time are broken by id.  Keys that
    ``seen`` (earlier hits with the same columns) already holds get no first.
    """
    order = order or ["sstime"]
    rank = F.struct(*[F.col(c) for c in order + ids]).alias("ev")
    firsts = (hits.select(F.inline(_flag_specs(flag_keys)), rank)
              .groupBy("flag", "day", "key")
              .agg(F.min("ev").alias("ev")))
    if seen is not None:
        # One row per key on both sides, so this join cannot be skewed.
        known = seen.select(F.inline(_flag_specs(flag_keys))).distinct()
        cond = ((firsts["flag"] == known["flag"]) & firsts["day"].eqNullSafe(known["day"])
                & (firsts["key"] == known["key"]))
        firsts = firsts.join(known, cond, "left_anti")
    by_hit = (firsts.select("flag", *[F.col(f"ev.{c}").alias(c) for c in ids])
              .groupBy(*ids)
              .agg(*[F.max((F.col("flag") == name).cast("int")).alias(name) for name in flag_keys]))
    # The join key is the hit's unique id: evenly spread whatever the key skew.
    out = hits.join(by_hit, ids, "left")
    return out.select(*hits.columns, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in flag_keys])


def hit_metrics(hits: DataFrame, ids: list[str], bucket: str = "day", order: str = "event",
                arrival: list[str] | None = None) -> DataFrame:
    """One row per hit with ``pv = 1`` and the four first-visit flags.

    Defaults: calendar days and event order (exactly one first hit per key).
    ``bucket='half_day'`` counts uv and vv per UTC half day; ``order='arrival'``
    (needs ``arrival`` columns, a timestamp first) judges each hit only against
    hits that arrived before it, as ``as_coded_flags`` does (that rule always
    uses half days).
    """
    if order == "arrival":
        if bucket != "half_day":
            raise ValueError("arrival order is defined with half-day periods")
        return as_coded_flags(hits, arrival or ["kafka_ts", *ids])
    if bucket == "half_day":
        keyed = (hits.withColumn("_period", half_day_period(F.col("sstime")).cast("string"))
                 .withColumn("_uv_key", F.concat("_period", F.lit("|"), "uvid"))
                 .withColumn("_vv_key", F.concat("_period", F.lit("|"), "ssid")))
        keys = {**FLAG_KEYS, "uv": ("reporttime", "_uv_key"), "vv": ("reporttime", "_vv_key")}
        flagged = first_hit_flags(keyed, ids, flag_keys=keys).drop("_period", "_uv_key", "_vv_key")
    else:
        flagged = first_hit_flags(hits, ids)
    return flagged.withColumn("pv", F.lit(1))


def prior_hit_counts(hits: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Counts of strictly earlier hits (smaller ``sstime``) with the same key.

    ``prior_visitor_day``, ``prior_session_day`` (same day), ``prior_ip`` and
    ``prior_visitor`` (any day).  Hits at the same millisecond do not count each
    other.  The flags of ``first_hit_flags`` compare these counts with 0, up to
    ties.
    """
    bucket = row_buckets(hits, "sstime", bucket_ms)
    out = hits
    for name, keys in (("prior_visitor_day", ["reporttime", "uvid"]),
                       ("prior_session_day", ["reporttime", "ssid"]),
                       ("prior_ip", ["cip"]),
                       ("prior_visitor", ["uvid"])):
        out = running_before(out, keys, bucket, ["sstime"], F.lit(1), "count", name, strict_range=True)
    return out


def as_coded_flags(hits: DataFrame, arrival: list[str], bucket_ms: int = HOUR_MS) -> DataFrame:
    """Flags under the legacy counting rule: half-day periods and arrival order.

    A hit is a first unless a hit that arrived earlier (``arrival`` order) has
    the same key and a time in [start of this hit's half day, this hit's time)
    for uv and vv, or any strictly smaller time for newip and newcust.  So an
    out-of-order or simultaneous first hit also counts.  ``arrival[0]`` must be
    a timestamp; it also picks the prefix-scan bucket.
    """
    period = half_day_period(F.col("sstime"))
    period_start = (F.floor(F.col("sstime") / F.lit(DAY_MS)) * F.lit(DAY_MS)
                    + period * F.lit(DAY_MS // 2))
    bucket = row_buckets(hits, f"unix_micros({arrival[0]})", bucket_ms * 1000)
    out = hits.withColumn("period", period).withColumn("period_start", period_start)
    specs = {"uv": ["reporttime", "period", "uvid"], "vv": ["reporttime", "period", "ssid"],
             "newip": ["cip"], "newcust": ["uvid"]}
    for name, keys in specs.items():
        out = running_before(out, keys, bucket, arrival, F.col("sstime"), "min", f"_min_{name}")
        earlier = F.col(f"_min_{name}")
        out = out.withColumn(name, (earlier.isNull() | (earlier >= F.col("sstime"))).cast("int"))
    return out.drop(*[f"_min_{n}" for n in specs]).withColumn("pv", F.lit(1))


def flags_against_history(batch: DataFrame, seen: DataFrame, ids: list[str]) -> DataFrame:
    """Flags of a new batch judged against stored history, then within the batch.

    ``seen`` holds history hits (``reporttime, uvid, ssid, cip``), all earlier
    than the batch.  A flag is 0 when history has the key (same day for uv and
    vv, any day for newip and newcust); otherwise 1 for the batch's first hit of
    the key.  History is reduced to distinct keys and compared with the batch's
    first hits, never hit by hit.
    """
    return first_hit_flags(batch, ids, seen=seen)
