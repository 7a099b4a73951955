"""Reading the Parquet tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``base_dir``; known tables use their fixed schema."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a stream of its files, be it one file or a folder of them."""
    path = table_path(base_dir, name)
    # A stream takes a single file only by a pattern, here one that no other name matches.
    return spark.readStream.schema(TABLES[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def select_columns(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """Warehouse read: the listed columns of a catalog table (or a Parquet path)."""
    if "/" in table:
        df = spark.read.parquet(table)
    else:
        df = spark.table(table)
    return df.select(*columns)

