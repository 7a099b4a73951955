"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, as a table read from files, and returns
the ones to go on with.  Rows are told apart by their place in that table, so missing or
repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, with_place
from clickflow.llm.decontaminate import benchmark_matches
from clickflow.llm.language_id import UNKNOWN, identify, text_model
from clickflow.llm.packing import pack_documents
from clickflow.llm.pii import redact
from clickflow.llm.simhash import near_duplicates


def placed(docs: DataFrame) -> DataFrame:
    return with_place(docs, "place_in_table")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text fits no known language; the source serves as their host."""
    rows = placed(docs)
    none = F.lit(None).cast("string")
    evidence = rows.select(F.col("place_in_table").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"),
                           F.col("source").alias("host"), none.alias("domain"))
    rejected = identify(evidence, text_model(docs.select("text", "lang"))).where(F.col("language") == UNKNOWN)
    return rows.join(rejected.select(F.col("id").alias("place_in_table")), "place_in_table", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    rows = placed(docs)
    groups = near_duplicates(rows.select(F.col("place_in_table").alias("id"), "text"))
    first = groups.where("id = component_id").select(F.col("id").alias("place_in_table"))
    return rows.join(first, "place_in_table", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    rows = placed(docs)
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    found = materialize(benchmark_matches(rows.select(F.col("place_in_table").alias("doc_id"), "text"), items), "leaks")
    leaks = found.select(F.col("doc_id").alias("place_in_table")).distinct()
    return rows.join(leaks, "place_in_table", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts by their kind."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan the training sequences: one row per piece of a document with its place."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
