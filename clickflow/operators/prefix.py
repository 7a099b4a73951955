"""Skew-safe running aggregates per key.

A plain window ``partitionBy(key).orderBy(time)`` sends every row of a key to
one task; a monitoring probe or a proxy address can hold a third of all rows.
Here the rows of a key are cut into time buckets.  The running value is the
aggregate of all earlier buckets (computed on a per-bucket summary, one row per
key and bucket) combined with the running value inside the row's own bucket.
Each task then sees at most one bucket of one key, and the summary window sees
one row per bucket.  Buckets are cut by time and by row count (``row_buckets``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"count": F.count, "min": F.min, "max": F.max, "sum": F.sum}
_CARRY = {"count": F.sum, "min": F.min, "max": F.max, "sum": F.sum}


def row_buckets(df: DataFrame, time: str, width: int, parts: int = 128) -> Column:
    """Numbers that never fall as ``time`` rises, one for each stretch of ``width``, cut further by row count.

    Cuts lie at ``parts`` quantiles of all rows, so no number has much more than 1/``parts`` of them even if
    one busy hour holds most.  Only rows at the very same time stay together.  ``time`` is a SQL expression.
    """
    share = [i / parts for i in range(1, parts)]
    found = df.select(F.expr(time).cast("double").alias("t")).approxQuantile("t", share, 0.2 / parts)
    cuts = sorted({int(t) for t in found})

    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"if({time} < {cuts[middle]}L, {search(low, middle)}, {search(middle + 1, high)})"

    return F.floor(F.expr(time) / F.lit(width)) * F.lit(len(cuts) + 1) + F.expr(search(0, len(cuts)))


def running_before(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                   value: Column, how: str, name: str, strict_range: bool = False) -> DataFrame:
    """Add column ``name``: aggregate ``how`` of ``value`` over the earlier rows of the key.

    Earlier means before the row in ``order`` (a total order within the key), or,
    with ``strict_range``, rows whose single ``order`` column is strictly
    smaller.  ``bucket`` must not decrease along ``order``, and key columns must
    not be null.  Counts of an empty
    set are 0; min, max and sum of an empty set are null.
    """
    agg, carry_agg = _AGGS[how], _CARRY[how]
    b = "_bucket"
    with_b = df.withColumn(b, bucket).withColumn("_value", value)
    summary = (with_b.groupBy(*keys, b).agg(agg("_value").alias("_bucket_value"))
               .withColumn("_carry", carry_agg("_bucket_value").over(
                   Window.partitionBy(*keys).orderBy(b)
                   .rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_bucket_value"))
    # An equi-join on the window's own partition columns: the join's exchange
    # already clusters rows the way the window below needs.
    joined = with_b.join(summary, keys + [b], "left")
    w = Window.partitionBy(*keys, b).orderBy(*order)
    w = (w.rangeBetween(Window.unboundedPreceding, -1) if strict_range
         else w.rowsBetween(Window.unboundedPreceding, -1))
    within = agg("_value").over(w)
    if how == "count":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + within
    elif how == "sum":
        combined = F.when(F.col("_carry").isNull(), within).when(within.isNull(), F.col("_carry")) \
            .otherwise(F.col("_carry") + within)
    elif how == "min":
        combined = F.least(F.col("_carry"), within)
    else:
        combined = F.greatest(F.col("_carry"), within)
    return joined.withColumn(name, combined).drop(b, "_value", "_carry")
