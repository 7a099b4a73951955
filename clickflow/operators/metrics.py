"""The five daily traffic metrics and the tables built around them.

pv      page views: every distinct hit counts 1
uv      distinct visitors of the day
vv      distinct sessions of the day (the session id alone, so a session that
        crosses midnight counts on both days)
newip   addresses whose earliest hit falls on the day
newcust visitors whose earliest hit falls on the day
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import utc_date
from clickflow.functions.timefn import half_day_period
from clickflow.schemas import METRICS

_PV, _UV, _VV, _IP, _CUST = range(5)


def daily_metrics(hits: DataFrame, event_key: Column | None = None,
                  visitor_key: Column | None = None, session_key: Column | None = None) -> DataFrame:
    """Daily report from hits (``reporttime, uvid, ssid, cip, sstime``).

    One aggregation does all five metrics: each hit is expanded in memory to
    five (kind, day, key) rows and grouped with a map-side partial aggregate, so
    a hot visitor or address is folded to one row per task before the shuffle.
    A second, tiny aggregation counts groups per day.

    ``event_key`` identifies a hit when the input may hold copies of a message
    (copies then count once towards pv); without it every row is a hit.
    ``visitor_key`` and ``session_key`` replace ``uvid`` and ``ssid`` for uv and
    vv (for instance to count per half day).
    """
    day, no_day = F.col("reporttime"), F.lit(None).cast("date")
    pv_key = event_key.cast("string") if event_key is not None else F.lit(None).cast("string")
    def kind(k: int, d: Column, key: Column) -> Column:
        return F.struct(F.lit(k).alias("kind"), d.alias("day"), key.cast("string").alias("key"))

    kinds = F.array(
        kind(_PV, day, pv_key),
        kind(_UV, day, visitor_key if visitor_key is not None else F.col("uvid")),
        kind(_VV, day, session_key if session_key is not None else F.col("ssid")),
        kind(_IP, no_day, F.col("cip")),
        kind(_CUST, no_day, F.col("uvid")),
    )
    groups = (hits.select(F.inline(kinds), "sstime")
              .groupBy("kind", "day", "key")
              .agg(F.min("sstime").alias("first_ms"), F.count(F.lit(1)).alias("n")))
    kind = F.col("kind")
    pv = (F.count_if(kind == _PV) if event_key is not None
          else F.sum(F.when(kind == _PV, F.col("n"))))
    return (groups
            .select(kind, F.coalesce("day", utc_date(F.col("first_ms"))).alias("reporttime"), "n")
            .groupBy("reporttime")
            .agg(F.coalesce(pv, F.lit(0)).cast("bigint").alias("pv"),
                 F.count_if(kind == _UV).alias("uv"),
                 F.count_if(kind == _VV).alias("vv"),
                 F.count_if(kind == _IP).alias("newip"),
                 F.count_if(kind == _CUST).alias("newcust")))


def daily_metrics_half_day(hits: DataFrame, event_key: Column | None = None) -> DataFrame:
    """Daily report where uv and vv count per UTC half day (00-12, 12-24)."""
    period = half_day_period(F.col("sstime")).cast("string")
    return daily_metrics(hits, event_key,
                         visitor_key=F.concat(period, F.lit("|"), F.col("uvid")),
                         session_key=F.concat(period, F.lit("|"), F.col("ssid")))


def sum_flags_by_day(hit_metrics: DataFrame) -> DataFrame:
    """Daily report as the sums of per-hit flags."""
    return (hit_metrics.groupBy("reporttime")
            .agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS]))


def first_seen_keys(hits: DataFrame) -> DataFrame:
    """For each address ('ip') and visitor ('visitor'): first time, first day, hits."""
    kinds = F.array(F.struct(F.lit("ip").alias("kind"), F.col("cip").alias("key")),
                    F.struct(F.lit("visitor").alias("kind"), F.col("uvid").alias("key")))
    return (hits.select(F.inline(kinds), "sstime")
            .groupBy("kind", "key")
            .agg(F.min("sstime").alias("first_sstime"), F.count(F.lit(1)).alias("hits"))
            .select("kind", "key", utc_date(F.col("first_sstime")).alias("first_day"),
                    "first_sstime", "hits"))


def accumulate_daily(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add daily increments to stored totals; a day on one side only is kept.

    Repeated days of either input are all added.
    """
    cols = ["reporttime", *METRICS]
    both = totals.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy("reporttime").agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS])


def reconcile(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Days where the stored report (summed per day) and a rebuilt one differ."""
    s = stored.groupBy("reporttime").agg(*[F.sum(m).cast("bigint").alias(f"stored_{m}") for m in METRICS])
    r = rebuilt.select("reporttime", *[F.col(m).cast("bigint").alias(f"rebuilt_{m}") for m in METRICS])
    joined = s.join(r, "reporttime", "full_outer")
    differs = None
    for m in METRICS:
        d = F.coalesce(F.col(f"stored_{m}"), F.lit(0)) != F.coalesce(F.col(f"rebuilt_{m}"), F.lit(0))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(
        "reporttime", *[f"stored_{m}" for m in METRICS], *[f"rebuilt_{m}" for m in METRICS])


def metric_series(hit_metrics: DataFrame, every_ms: int = 3_600_000) -> DataFrame:
    """Running daily totals sampled at the end of every interval (default a UTC hour) with hits.

    Hits are first summed per interval (partial aggregation); the running sum
    is a window over the day's intervals only.  ``every_ms`` must divide a day.
    """
    if 86_400_000 % every_ms:
        raise ValueError("the interval must divide a day")
    start = F.floor(F.col("sstime") / F.lit(every_ms)) * F.lit(every_ms)
    hourly = (hit_metrics.groupBy(start.alias("hour_ms"), "reporttime")
              .agg(*[F.sum(m).cast("bigint").alias(m) for m in METRICS]))
    w = (Window.partitionBy("reporttime").orderBy("hour_ms")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hourly.select(F.timestamp_millis(F.col("hour_ms")).alias("sample_time"), "reporttime",
                         *[F.sum(m).over(w).cast("bigint").alias(m) for m in METRICS])


def recent_samples(series: DataFrame, n: int = 8) -> DataFrame:
    """The newest ``n`` samples, numbered 1..n oldest first, as '[pv,uv,vv,newip,newcust]'."""
    newest = series.orderBy(F.col("sample_time").desc()).limit(n)
    payload = F.concat(F.lit("["), F.concat_ws(",", *[F.col(m).cast("string") for m in METRICS]), F.lit("]"))
    # A window over at most n rows.
    position = F.row_number().over(Window.orderBy("sample_time")).cast("int")
    return newest.select(position.alias("position"), "sample_time", payload.alias("payload"))


def traffic_by(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Hits (``pv``) and distinct visitors (``uv``) per group of ``keys``.

    Two grouped aggregates (first per visitor, then per group), each with a
    map-side partial aggregate, so a hot page or visitor is folded early.
    """
    per_visitor = hits.groupBy(*keys, "uvid").agg(F.count(F.lit(1)).alias("_n"))
    return per_visitor.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("pv"),
                                         F.count(F.lit(1)).alias("uv"))
