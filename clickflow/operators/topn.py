"""Top-n rows per group without sending a hot group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: Column | int, rank: str,
          salt_col: str, salts: int = 64) -> DataFrame:
    """Keep the first ``n`` rows of each ``keys`` group by ``order``, numbered 1.. in ``rank``.

    Phase one ranks within (group, salt) where the salt is a hash of
    ``salt_col``; only the first ``n`` of each survive, so phase two ranks at
    most ``n * salts`` rows per group.  ``n`` may be a column (per-row limit,
    constant within a group).  ``order`` must be a total order within a group.
    """
    limit = F.lit(n) if isinstance(n, int) else n
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    # Dealt explicitly: rows that already lie by ``keys`` would else stay that way, a hot group in one task.
    first = (df.withColumn("_salt", salt).repartition(*keys, "_salt")
             .withColumn("_r1", F.row_number().over(Window.partitionBy(*keys, "_salt").orderBy(*order)))
             .where(F.col("_r1") <= limit))
    second = first.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return second.where(F.col(rank) <= limit).drop("_salt", "_r1").withColumn(rank, F.col(rank).cast("int"))
