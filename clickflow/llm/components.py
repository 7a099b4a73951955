"""Connected components of a large undirected graph, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates large-star and small-star steps, which reconnect every neighbour to the
    smallest one around it, until all components are stars.  Nodes are longs; each
    round is written to the shared folder.  No edges give no rows.
    """
    state = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    seen = None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        state = materialize(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
    stars = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
