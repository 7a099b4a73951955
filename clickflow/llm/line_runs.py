"""Dropping lines that many documents share, with an index of line hashes that grows by batches.

The index is a folder of runs.  A run is a Parquet table sorted by line hash that tells for each
line how many documents held it and the largest document id among them.  Runs are merged by
levels, so their number grows with the logarithm of the number of batches.  Built-in functions only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns, with_place
from clickflow.session import work_path

HASH = ["h1", "h2"]
RUN = "h1 long, h2 long, documents long, last long"
BLANKS = " \t\n\x0b\f\r"
FANOUT = 3


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is (``lower`` is faster and does the same to plain ASCII)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(place, doc_id, line, h1, h2)``: the lines of ``docs(place, doc_id, text)`` that are long enough.

    Two 64-bit hashes stand for a line without the white space at its ends, in lower case.
    """
    lines = docs.select("place", "doc_id", F.posexplode(F.split(ascii_lower(F.col("text")), "\n")).alias("line", "key"))
    key = F.btrim("key", F.lit(BLANKS))
    return lines.select("place", "doc_id", "line", key.alias("key")).where(F.char_length("key") >= min_chars).select(
        "place", "doc_id", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def merge_runs(runs: list[DataFrame]) -> DataFrame:
    """One row per line hash of all ``runs``."""
    every = runs[0]
    for run in runs[1:]:
        every = every.unionByName(run)
    return every.groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


class LineRuns:
    """The index in ``path``.  A run's folder is named by the batches it covers.

    A folder that is unfinished, or covered by a merged one, is passed over: a crash in the middle of a
    merge loses nothing, and the batch that was being added is added again.
    """

    def __init__(self, spark: SparkSession, path: str, min_documents: int):
        self.spark, self.path, self.min_documents = spark, path.rstrip("/"), min_documents

    def spans(self) -> list[tuple[int, int]]:
        """First and last batch of each run, oldest first."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        found = [tuple(map(int, re.search(r"/(\d+)-(\d+)/_SUCCESS$", f.getPath().toString()).groups())) for f in files]
        return sorted(s for s in found if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in found))

    def read(self, span: tuple[int, int]) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(f"{self.path}/{span[0]}-{span[1]}")

    def write(self, rows: DataFrame, span: tuple[int, int]) -> None:
        rows.sortWithinPartitions(*HASH).write.mode("overwrite").parquet(f"{self.path}/{span[0]}-{span[1]}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines(place, doc_id, h1, h2)``, whose documents no earlier batch held.

        The batch is merged against the runs first.  A line that one run has already counted often
        enough, and with a larger document id, changes nothing any more and is left out, so a line of
        every document is stored a few times only.
        """
        per_document = lines.groupBy("place", *HASH).agg(F.max("doc_id").alias("doc_id"))
        own = per_document.groupBy(*HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        spans = self.spans()
        for span in spans:
            run = self.read(span).where(F.col("documents") >= self.min_documents).alias("run").hint("merge")
            settled = ((F.col("own.h1") == F.col("run.h1")) & (F.col("own.h2") == F.col("run.h2"))
                       & (F.col("run.last") >= F.coalesce("own.last", "run.last")))
            own = own.alias("own").join(run, settled, "left_anti")
        batch = spans[-1][1] + 1 if spans else 0
        self.write(own, (batch, batch))
        self.compact()

    def compact(self) -> None:
        """Merge the newest runs while ``FANOUT`` of them cover equally many batches."""
        while True:
            newest = self.spans()[-FANOUT:]
            if len(newest) < FANOUT or len({last - first for first, last in newest}) > 1:
                return
            self.write(merge_runs([self.read(s) for s in newest]), (newest[0][0], newest[-1][1]))

    def repeated(self) -> DataFrame:
        """``(h1, h2, last)`` of the lines that at least ``min_documents`` documents hold."""
        return merge_runs([self.read(s) for s in self.spans()]).where(F.col("documents") >= self.min_documents).drop("documents")


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines numbered in ``dropped`` (ascending, from 0; null: none)."""
    def rest(lines: Column) -> Column:
        ends = F.concat(dropped, F.array(F.size(lines)))
        gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), dropped).alias("after"), ends.alias("before"))
        return F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["after"] + 2, g["before"] - g["after"] - 1)))

    # A one-element array binds the lines once for all their uses.
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(rest(lines), "\n"))[0]
    return F.when(dropped.isNull(), text).otherwise(kept)


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 6) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` for every row of ``docs(doc_id, text)``.

    A line of at least ``min_chars`` characters that ``min_documents`` rows or more share stays only in
    the rows with the largest id among them; upper case and white space at its ends don't matter.  The
    index takes the documents in ``batches``, those with the largest ids first, so a line's first sight is
    mostly the copy that stays.  A null text counts as empty, and as one line.  A null id counts as
    smaller than any other.  Rows with equal ids are documents of their own.
    """
    spark = docs.sparkSession
    rows = with_place(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                  F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    cuts = rows.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum([(F.col("doc_id") < cut).cast("int") for cut in cuts], F.lit(0))
    lines = materialize(hashed_lines(rows, min_chars).withColumn("batch", F.coalesce(batch, F.lit(len(cuts)))), "lines", "batch")
    index = LineRuns(spark, work_path(spark, "llm", "line-runs", fresh=True), min_documents)
    for i in range(len(cuts) + 1):
        index.add(lines.where(F.col("batch") == i))
    repeated = materialize(index.repeated(), "repeated-lines")  # as a table, so that Spark can split a frequent line's rows
    dropped = (lines.join(repeated, HASH).where(~F.col("doc_id").eqNullSafe(F.col("last")))
               .groupBy("place").agg(F.sort_array(F.collect_list("line")).alias("dropped")))
    found = rows.join(dropped, "place", "left")
    return found.select("doc_id", without_lines(F.col("text"), F.col("dropped")).alias("text"),
                        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with three or more, as counts and a hash of the rest."""
    docs = drop_shared_lines(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
