"""Toxicity scores from sparse logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them.  Every
coordinate has its own learning rate, and L1 keeps most weights at exactly zero, so the
model that tasks receive is small.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns

BITS = 20
SHARD_ROWS = 8_000
words_of = re.compile(r"\w+").findall


class Features:
    """Distinct feature numbers of a text; word hashes are remembered up to a bound."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words, known = words_of(text.lower()), self.known
        if len(known) > 500_000:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = zlib.crc32(word.encode("utf-8", "replace"))
        h = np.array([known[w] for w in words], np.uint64)
        found = [np.zeros(1, np.uint64), h]  # feature 0 is the bias
        for gap in (1, 2):
            found.append(h[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap) ^ h[gap:] * np.uint64(0xC2B2AE3D27D4EB4F))
        mixed = np.concatenate(found)
        mixed *= np.uint64(0xFF51AFD7ED558CCD)
        return np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int64)


def ftrl_weights(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
                 l1: float = 8.0, l2: float = 1.0, passes: int = 4) -> np.ndarray:
    """Weights after ``passes`` over the rows, with per-coordinate rates and L1 sparsity."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    weigh = lambda i: np.where(np.abs(z[i]) > l1, (np.sign(z[i]) * l1 - z[i]) / ((beta + np.sqrt(n[i])) / alpha + l2), 0.0)
    for _ in range(passes):
        for i, label in zip(rows, labels):
            w, root = weigh(i), np.sqrt(n[i])
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            n[i] += slope * slope
            z[i] += slope - (np.sqrt(n[i]) - root) / alpha * w
    return weigh(slice(None))


def train(texts: DataFrame, max_rows: int = 64_000) -> np.ndarray:
    """Weights from labelled ``texts(text, label)``.

    About ``max_rows`` rows, picked by a hash of the text, are dealt to shards of ``SHARD_ROWS``,
    copies of a text to one after the other; each shard is trained alone and the weights are averaged.  Rows without a label teach
    nothing, a null text counts as empty, and no rows give all-zero weights.
    """
    keyed = with_key(texts)
    return fit_shards(*sample(keyed, keyed, max_rows))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 64_000) -> np.ndarray:
    """Like :func:`train`, for ``docs(doc_id, text)`` whose ``labels(doc_id, label)`` are kept apart.

    Ids, labels and hashes of the texts are joined and sampled; only the texts of the sample leave their place.
    """
    keyed = with_key(docs)
    return fit_shards(*sample(keyed, keyed.select("doc_id", "key").join(labels, "doc_id"), max_rows))


def with_key(texts: DataFrame) -> DataFrame:
    """``texts`` without null texts, and ``key``, a hash of the text."""
    return texts.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumn("key", F.xxhash64("text"))


def sample(keyed: DataFrame, labelled: DataFrame, most: int) -> tuple[DataFrame, int]:
    """About ``most`` rows ``(text, label, copy)`` of the ``labelled(key, label)`` texts, and their number.

    Equal rows are counted first and give a share of their copies, so a frequent text comes in neither
    whole nor not at all.  ``copy`` numbers them from 0.
    """
    counts = materialize(labelled.where("label is not null").groupBy("key", F.col("label").cast("int").alias("label"))
                         .agg(F.count("*").alias("n")), "label-counts")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    share = min(1.0, most / max(rows, 1))
    copies = F.ceil(F.col("n") * share - F.pmod("key", F.lit(1_000_000)) / 1e6)
    taken = materialize(counts.select("key", "label", copies.alias("copies")).where("copies > 0"), "label-sample")
    # About ``most`` rows at most, so they can go to every task.
    texts = keyed.join(F.broadcast(taken.select("key").distinct()), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    numbered = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return texts.join(F.broadcast(taken), "key").select("text", "label", numbered), min(rows, most)


def fit_shards(texts: DataFrame, rows: int) -> np.ndarray:
    """Train one model per shard on about ``rows`` rows of ``texts(text, label, copy)`` and average them."""
    shards = max(1, round(rows / SHARD_ROWS))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            marks = [features(text.as_py()).astype(np.int32).tobytes() for text in batch.column(0)]
            order = [zlib.crc32(m) + copy for m, copy in zip(marks, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(marks, pa.binary()), batch.column(1), pa.array(order, pa.int64())],
                                             names=["marks", "label", "deal"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["deal", "label"])
        w = ftrl_weights([np.frombuffer(m, np.int32) for m in group["marks"]], group["label"].to_numpy())
        used = np.flatnonzero(w)
        return pd.DataFrame({"feature": used, "weight": w[used]})

    fitted = (texts.mapInArrow(featurize, "marks binary, label int, deal long")
              .groupBy((F.col("deal") % shards).alias("shard")).applyInPandas(fit, "feature long, weight double"))
    weights = np.zeros(1 << BITS, np.float32)  # the driver holds at most this many weights
    found = fitted.groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    weights[found["feature"].to_numpy(np.int64)] = found["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``: the probability of the label 1."""
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, w = Features(), np.zeros(1 << BITS)
        w[shared.value[0]] = shared.value[1]
        for batch in batches:
            sums = np.array([w[features(text.as_py() or "")].sum() for text in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    weights = train_on_labels(docs, labels.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    return score(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
