"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.session import work_path


def materialize(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write ``df`` once to the shared work folder, with a folder for each value of ``partitions``, and read it back.

    Cuts lineage: a lost executor costs the tasks it ran, not the jobs before.
    """
    path = work_path(df.sparkSession, "llm", name, fresh=True)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables of one job in the shared work folder, each deleted once it has been read for the last time."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`materialize`; ``name`` must be new to this job."""
        path = self.folders[name] = work_path(self.spark, "llm", name, fresh=True)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete the tables written under ``names``; nothing that is still to run may read them."""
        for name in names:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folders.pop(name))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_place(rows: DataFrame, name: str = "place") -> DataFrame:
    """Add ``name``, a number of each row that every scan of the table gives alike.

    ``rows`` is a Parquet table, or a selection from one; other frames are written first.  The
    number comes from the file and the row's position in it.  Spark's own running ids follow
    the cut of a scan into tasks, which changes when executors come or go.
    """
    try:
        placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return with_place(materialize(rows, "placed"), name)
    paths = sorted(r[0] for r in placed.select("_file").distinct().collect())  # the driver lists them for any scan
    first = rows.sparkSession.createDataFrame([(path, i << 40) for i, path in enumerate(paths)], "_file string, _first long")
    return placed.join(F.broadcast(first), "_file").select(*rows.columns, (F.col("_first") + F.col("_row")).alias(name))


def sample_texts(texts: DataFrame, label: str, most: int) -> tuple[DataFrame, int]:
    """About ``most`` rows of ``texts(text, <label>)``, the same in every run, and their number.

    Equal rows are counted first and give a share of their copies, so a frequent text comes in
    neither whole nor not at all.  ``copy`` numbers them from 0.
    """
    keyed = texts.withColumn("key", F.xxhash64("text"))
    counts = materialize(keyed.groupBy("key", label).agg(F.count("*").alias("n")), "text-counts")
    rows = counts.agg(F.sum("n")).first()[0] or 0
    share = min(1.0, most / max(rows, 1))
    taken = counts.select("key", label, F.ceil(F.col("n") * share - F.pmod("key", F.lit(1_000_000)) / 1e6).alias("taken")).where("taken > 0")
    picked = keyed.join(F.broadcast(taken), ["key", label]).groupBy("key", label).agg(  # about ``most`` keys at most
        F.first("text").alias("text"), F.first("taken").alias("taken"))
    return picked.select("text", label, F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("copy")), min(rows, most)


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)
