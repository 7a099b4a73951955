"""Who visits: client attributes per day, and visitors who come back week after week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.topn import top_n


def audience_report(hits: DataFrame, attributes: list[str], day: str = "reporttime",
                    visitor: str = "uvid") -> DataFrame:
    """Hits and distinct visitors per day, attribute name and value.

    A visitor's settings rarely change within a day, so hits are first counted per
    day, visitor and whole profile; only those few rows are spread over the attributes.
    """
    profiles = hits.groupBy(day, visitor, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes]))
    per_visitor = (profiles.select(day, visitor, "_n", pairs.alias("_a"))
                   .groupBy(day, "_a.attribute", "_a.value", visitor).agg(F.sum("_n").alias("_n")))
    return per_visitor.groupBy(day, "attribute", "value").agg(F.sum("_n").alias("hits"),
                                                              F.count(F.lit(1)).alias("visitors"))


def visitor_retention(hits: DataFrame, day: str = "reporttime", visitor: str = "uvid") -> DataFrame:
    """Visitors of each weekly cohort seen again in each later week (weeks start on Monday).

    A cohort is the visitors whose earliest hit falls in ``cohort_week``.  Hits are
    reduced to one row per visitor and week before anything is compared.  A hit whose
    time is outside the range of dates has no week and is left out.
    """
    weeks = (hits.select(visitor, F.trunc(day, "week").alias("_week")).where(F.col("_week").isNotNull())
             .distinct())
    first = F.min("_week").over(Window.partitionBy(visitor))
    counted = (weeks.withColumn("cohort_week", first)
               .groupBy("cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("weeks_later"))
               .agg(F.count(F.lit(1)).alias("visitors")))
    # Everyone of a cohort is seen in its first week, so that count is its size.
    return counted.withColumn("cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week")))


def rolling_visitors(hits: DataFrame, windows: list[int], day: str = "reporttime", visitor: str = "uvid") -> DataFrame:
    """``active_N``: distinct visitors of the N calendar days that end with each day that has hits.

    A day keeps its visitor active for N days, or until the visitor's next day takes over.  These stretches
    don't overlap, so a running sum of their starts and ends counts every visitor once, and no visit is
    copied to the days it counts for.  Hits without a day are left out.
    """
    days = hits.select(visitor, day).where(F.col(day).isNotNull()).distinct()
    days = days.withColumn("_next", F.lead(day).over(Window.partitionBy(visitor).orderBy(day)))
    # least() passes over a missing next day.
    ends = F.array(*[F.struct(F.lit(n).alias("window"), F.least(F.date_add(day, n), "_next").alias("end")) for n in windows])
    stretches = days.select(day, F.explode(ends).alias("_e")).select(F.col("_e.window").alias("_window"), F.explode(F.array(
        F.struct(F.col(day).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("hit")),
        F.struct(F.col("_e.end").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("hit")))).alias("_c"))
    changes = stretches.groupBy(F.col("_c.at").alias(day)).agg(
        F.max("_c.hit").alias("_hit"), *[F.sum(F.when(F.col("_window") == n, F.col("_c.change")).otherwise(0)).alias(f"_{n}") for n in windows])
    sofar = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    return changes.select(day, "_hit", *[F.sum(f"_{n}").over(sofar).alias(f"active_{n}") for n in windows]).where("_hit = 1").drop("_hit")


def related_pages(hits: DataFrame, n: int = 10, page: str = "page", visitor: str = "uvid") -> DataFrame:
    """The ``n`` pages whose visitors overlap most with those of each page (shared / visitors of either).

    Hits are reduced to one row per visitor and page; both sides of the join by visitor are shuffled for it, so
    Spark can split a visitor of very many pages.
    """
    seen = hits.select(visitor, page).distinct()
    sizes = seen.groupBy(page).agg(F.count(F.lit(1)).alias("_n"))
    other = seen.select(F.concat(visitor, F.lit("")).alias("_visitor"), F.col(page).alias("related_page"))
    shared = (seen.join(other, (F.col(visitor) == F.col("_visitor")) & (F.col(page) < F.col("related_page")))
              .groupBy(page, "related_page").agg(F.count(F.lit(1)).alias("common_visitors")))
    scored = (shared.join(sizes, page).join(sizes.select(F.col(page).alias("related_page"), F.col("_n").alias("_m")), "related_page")
              .withColumn("similarity", F.col("common_visitors") / (F.col("_n") + F.col("_m") - F.col("common_visitors"))))
    both = [F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ((page, "related_page"), ("related_page", page))]
    pairs = scored.select(F.explode(F.array(*both)).alias("_p"), "common_visitors", "similarity").select(
        F.col("_p.a").alias(page), F.col("_p.b").alias("related_page"), "common_visitors", "similarity")
    return top_n(pairs, [page], [F.desc("similarity"), F.asc("related_page")], n, "rank", salt_col="related_page")
