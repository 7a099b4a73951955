"""Picking documents that resemble a target text: importance resampling over hashed word runs.

Documents and target are reduced to histograms of hashed features.  A feature that the target has
more often than the documents gains a document that holds it; documents with a high mean gain are
likelier to be drawn.  Noise from a hash of the document id makes the draw random and repeatable.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from clickflow.llm.common import materialize, read_columns

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # digits, a-z and everything beyond ASCII
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
KNOWN = 500_000  # word runs whose buckets are remembered


class RunBuckets:
    """Buckets of all runs of one to ``most`` consecutive words of a text, as unsigned 32-bit numbers."""

    def __init__(self, buckets: int, most: int):
        self.buckets, self.most, self.known = buckets, most, {}
        self.split = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True).pre_tokenize_str

    def __call__(self, text: str) -> tuple[np.ndarray, int]:
        """The buckets and the number of words."""
        words = [word for word, _ in self.split(text.encode().translate(LOWER).decode())]
        found = [self.of(words)]
        if self.most > 1 and len(words) > 1:
            # With the words one space apart, a run of words is the text from its first offset to its last.
            joined = " ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            found += [self.of([joined[a:b] for a, b in zip(starts[:1 - n].tolist(), ends[n - 1:].tolist())])
                      for n in range(2, self.most + 1)]
        return np.concatenate(found), len(words)

    def of(self, runs: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > KNOWN:
            known.clear()
        try:
            return np.fromiter(map(known.__getitem__, runs), np.uint32, len(runs))
        except KeyError:
            known.update((r, crc32(r.encode()) % self.buckets) for r in {*runs} if r not in known)
            return np.fromiter(map(known.__getitem__, runs), np.uint32, len(runs))


def word_runs(texts: DataFrame, buckets: int, most: int) -> DataFrame:
    """``texts`` with its ``text`` replaced by ``words``, their number, and ``runs``, the buckets of its word runs."""
    others = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of = RunBuckets(buckets, most)
        for batch in batches:
            found = [buckets_of(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, others), pa.array([n for _, n in found], pa.int64()),
                 pa.array([runs.tobytes() for runs, _ in found], pa.binary())], names=[*others, "words", "runs"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return texts.mapInArrow(run, ", ".join([*kinds, "words long", "runs binary"]))


def histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in ``featured(runs)``; the driver gets one number per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                counts += np.bincount(np.frombuffer(runs.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    found = featured.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total[found["bucket"].to_numpy(np.int64)] = found["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the source."""
    s_all, t_all, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(featured: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace ``runs`` by ``n_features``, their number, and ``weight``, their floored mean gain (none: 0)."""
    others = [c for c in featured.columns if c != "runs"]
    shared = featured.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            runs = [np.frombuffer(r.as_buffer(), np.uint32) for r in batch.column("runs")]
            weights = [int(gain[r].sum()) // max(len(r), 1) for r in runs]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array([len(r) for r in runs], pa.int64()),
                                              pa.array(weights, pa.int64())], names=[*others, "n_features", "weight"])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in featured.schema if f.name != "runs"]
    return featured.mapInArrow(run, ", ".join([*kinds, "n_features long", "weight long"]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, most: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every row of ``docs(doc_id, text)`` with ``n_features, weight, score`` and its ``rank`` if drawn.

    Of the documents with at least ``min_words`` words the ``percent`` with the highest scores are drawn; ties go
    to the smaller id, then to fewer features.  Features are runs of one to ``most`` words of whole texts.  A null text
    counts as empty; a null id is hashed as empty and drawn last among ties.  ``target`` has a ``text``.
    """
    plain = lambda rows, *names: rows.select(*names, F.col("text").cast("string").alias("text"))
    featured = materialize(word_runs(plain(docs, F.col("doc_id").cast("long").alias("doc_id")), buckets, most), "word-runs")
    gains = bucket_gains(histogram(featured, buckets), histogram(word_runs(plain(target), buckets, most), buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(weigh(featured, gains).withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))), "eligible": F.col("words") >= min_words}), "scores")
    # Scores are whole numbers within a fixed range, so there are few of them and each has few documents.
    per_score = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = per_score.select("score", F.coalesce(F.sum("n").over(
        Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    drawn = scored.where("eligible").count() * percent // 100
    place = F.row_number().over(Window.partitionBy("eligible", "score").orderBy(F.asc_nulls_last("doc_id"), "n_features", "weight"))
    rank = F.when(F.col("eligible"), F.col("above") + F.col("place"))
    return scored.withColumn("place", place).join(above, "score", "left").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those that resemble the benchmark's texts most."""
    return resample(read_columns(spark, data_dir, "documents", "doc_id", "text"), read_columns(spark, data_dir, "benchmark", "text"))
