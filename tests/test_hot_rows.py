"""One busy key must not end in one task: rows of the versioned store, and hits of a visitor."""

import pytest
from pyspark.sql import functions as F

from clickflow.operators import cells as C, flags, sessions
from clickflow.schemas import CELLS

SPLIT_EARLY = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}


@pytest.fixture
def split_early(spark):
    """Settings under which small test tables are split like large ones, and nothing is broadcast."""
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def cells_with_a_hot_row(spark):
    """60,000 cells, a third of them in one row, and some delete markers."""
    n = F.col("id")
    row = F.when(n % 3 == 0, "hot").otherwise(F.concat(F.lit("r"), (n % 5000).cast("string")))
    op = F.when(n % 100 == 1, "delete_row").when(n % 100 == 2, "delete_column").otherwise("put")
    named = lambda c: F.when(op != "delete_row", c)
    return spark.range(60_000).select(
        row.alias("row_key"), named(F.lit("f")).alias("family"), named(F.concat(F.lit("q"), n.cast("string"))).alias("qualifier"),
        (n % 1000).alias("ts"), n.alias("seq"), op.alias("op"), F.when(op == "put", F.sha2(n.cast("string"), 512).cast("binary")).alias("value"),
        F.lit(None).cast("long").alias("ttl_ms"), F.lit(None).cast("array<array<string>>").alias("visibility")).to(CELLS)


def tasks_of(df, condition, folder):
    """How many tasks wrote rows that meet ``condition``."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder).where(condition).select(F.input_file_name()).distinct().count()


@pytest.mark.parametrize("read", [C.without_row_deletes, C.live_versions, C.current_versions, lambda c: C.newest_live_versions(c, 3)],
                         ids=["row deletes", "live", "current", "newest"])
def test_cells_of_a_hot_row_are_spread(spark, split_early, tmp_path, read):
    cells_with_a_hot_row(spark).write.parquet(str(tmp_path / "cells"))
    found = read(spark.read.schema(CELLS).parquet(str(tmp_path / "cells")))
    assert tasks_of(found, "row_key = 'hot'", str(tmp_path / "found")) > 2


def test_paging_deals_a_row_by_salt_first(spark, split_early):
    plan = C.page_columns(C.current_versions(cells_with_a_hot_row(spark)), 2, 0)._jdf.queryExecution().executedPlan().toString()
    first_ranking = plan[plan.rindex("Window ["):]
    assert "_salt" in first_ranking[first_ranking.index("Exchange"):].split("\n")[0]


def test_retention_ranks_before_deletes(spark):
    rows = [("r", "f", "q", t, t, "put", b"v", None, None) for t in range(1, 40)] + [("r", "f", "q", 38, 99, "delete_column", None, None, None)]
    rows += [("r", "other", "q", t, t, "put", b"v", None, None) for t in (1, 2)]
    policy = spark.createDataFrame([("f", 3, None, 0)], "family string, max_versions int, ttl_s bigint, min_versions int")
    cells = spark.createDataFrame(rows, CELLS)
    kept = C.retained_versions(cells, policy, 10**6)
    assert sorted((r.family, r.ts) for r in kept.collect()) == [("f", 39), ("other", 1), ("other", 2)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_row_del_ts") < plan.index("row_number")  # the marker join stands above the ranking


def hits_with_a_busy_hour(spark):
    """30,000 hits of a month; one visitor sends a tenth of them within one hour, a good part within a minute."""
    i, busy = F.col("id"), F.col("id") % 10 == 0
    spread = F.when(i % 20 == 0, i % 60_000).otherwise(i * 1201 % 3_600_000)
    time = F.when(busy, 1_772_323_200_000 + spread).otherwise(1_772_323_200_000 + i * 86_399)
    hits = spark.range(30_000).select(i, F.when(busy, "busy").otherwise((i % 700).cast("string")).alias("uvid"), time.alias("sstime"))
    return hits.withColumns({"ssid": F.col("uvid"), "cip": F.col("uvid"), "reporttime": F.timestamp_millis("sstime").cast("date")})


@pytest.mark.parametrize("scan", [lambda h: sessions.sessionize(h, ["id"]), lambda h: sessions.session_hit_numbers(h, ["id"]), flags.prior_hit_counts],
                         ids=["sessions", "hit numbers", "prior hits"])
def test_hits_of_a_busy_hour_are_spread(spark, split_early, tmp_path, scan):
    hits_with_a_busy_hour(spark).write.parquet(str(tmp_path / "hits"))
    found = scan(spark.read.parquet(str(tmp_path / "hits")))
    assert tasks_of(found, "uvid = 'busy'", str(tmp_path / "found")) > 3


def test_buckets_rise_with_time_and_hold_few_rows(spark):
    from clickflow.operators.prefix import row_buckets

    hits = hits_with_a_busy_hour(spark)
    rows = hits.select("uvid", "sstime", row_buckets(hits, "sstime", 3_600_000).alias("b")).orderBy("sstime").collect()
    assert all(x.b <= y.b for x, y in zip(rows, rows[1:]))
    busy = [r.b for r in rows if r.uvid == "busy"]
    assert max(busy.count(b) for b in {*busy}) < 2 * len(rows) / 128
    assert row_buckets(hits.limit(0), "sstime", 1000) is not None
