"""Text folders: lines of files that appear in a folder, and text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files appearing in ``folder``, one row (``value``) per line."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read (backfill) of the same folder."""
    return spark.read.text(folder)
