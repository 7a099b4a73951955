"""The bucketed prefix scans and salted top-n against brute force.

Tiny buckets and few salts force every carry path: a hot key spread over many
buckets, empty buckets between hits, ties on time, and a single-row key.
"""

import random

import pandas as pd
from pyspark.sql import functions as F

from clickflow.operators import sessions
from clickflow.operators.prefix import running_before
from clickflow.operators.topn import top_n


def _events(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(12)}"
        rows.append((i, key, rnd.randrange(0, 20_000) // 7 * 7, rnd.randrange(-5, 50)))
    rows.append((n, "lonely", 5, 1))
    return rows


def test_prior_counts_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id bigint, key string, t bigint, v bigint")
    out = running_before(df, ["key"], F.floor(F.col("t") / 100), ["t"], F.lit(1), "count", "prior",
                         strict_range=True).collect()
    got = {r.id: r.prior for r in out}
    for i, k, t, _ in rows:
        assert got[i] == sum(1 for _, k2, t2, _ in rows if k2 == k and t2 < t)


def test_running_min_and_sum_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id bigint, key string, t bigint, v bigint")
    mins = running_before(df, ["key"], F.floor(F.col("t") / 250), ["t", "id"], F.col("v"), "min", "m")
    sums = running_before(mins, ["key"], F.floor(F.col("t") / 250), ["t", "id"], F.col("v"), "sum", "s")
    got = {r.id: (r.m, r.s) for r in sums.collect()}
    for i, k, t, _ in rows:
        earlier = [v for j, k2, t2, v in rows if k2 == k and (t2, j) < (t, i)]
        assert got[i] == ((min(earlier), sum(earlier)) if earlier else (None, None))


def test_sessionize_matches_brute_force(spark):
    rows = _events(300, seed=3)
    df = spark.createDataFrame([(i, k, t * 100) for i, k, t, _ in rows], "id bigint, uvid string, sstime bigint")
    out = sessions.sessionize(df, ["id"], gap_ms=1_000, bucket_ms=3_000).collect()
    got = {r.id: (r.session_start, r.hit_no) for r in out}
    pdf = pd.DataFrame([(i, k, t * 100) for i, k, t, _ in rows], columns=["id", "uvid", "sstime"])
    for _, g in pdf.sort_values(["uvid", "sstime", "id"]).groupby("uvid"):
        start, prev, n = None, None, 0
        for r in g.itertuples():
            if prev is None or r.sstime - prev > 1_000:
                start, n = r.sstime, 0
            assert got[r.id] == (start, n), (r, got[r.id])
            prev, n = r.sstime, n + 1


def test_top_n_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id bigint, key string, t bigint, v bigint")
    out = top_n(df, ["key"], [F.col("t").desc(), F.col("id").desc()], 3, "rank", salt_col="id", salts=4).collect()
    got = {(r.key, r.rank): r.id for r in out}
    pdf = pd.DataFrame(rows, columns=["id", "key", "t", "v"]).sort_values(["t", "id"], ascending=False)
    want = {(k, n + 1): i for k, g in pdf.groupby("key") for n, i in enumerate(g["id"].head(3))}
    assert got == want
