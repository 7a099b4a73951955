"""Counting the documents' tokens in flat files of token ids that have no index.

The files are cut into blocks.  Each block is searched for the end-of-document id as one
array operation, and a prefix scan over the blocks' last hits gives the documents that
cross block boundaries their full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.common import materialize

SCANNED = "file string, block long, hits long, last long, tokens long, ends array<long>"


def block_ends(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """One row per block of ``files(file, content)`` with the positions in the file of its separators."""
    width = block_tokens * token_bytes
    blocks = F.expr(f"transform(sequence(0L, (octet_length(content) - 1) div {width}), "
                    f"i -> struct(i as block, substring(content, cast(i * {width} as int) + 1, {width}) as ids))")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, ids in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(ids.as_buffer(), f"<u{token_bytes}", len(ids.as_buffer()) // token_bytes)
                ends = np.flatnonzero(ids == end_id) + block.as_py() * block_tokens
                last = int(ends[-1]) if len(ends) else None
                yield pa.RecordBatch.from_pylist([{
                    "file": file.as_py(), "block": block.as_py(), "hits": len(ends), "last": last, "tokens": len(ids),
                    "ends": ends}], pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("block", "hits", "last", "tokens")),
                                               ("ends", pa.list_(pa.int64()))]))

    return (files.where(F.octet_length("content") >= token_bytes).select("file", F.explode(blocks).alias("b"))
            .select("file", "b.block", "b.ids").mapInArrow(run, SCANNED))


def document_lengths(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = 1 << 20) -> DataFrame:
    """``(file, document, start, tokens, closed)``: every document in order, without its separator.

    ``files`` has a name and the whole ``content`` of each file (unsigned little-endian ids).
    Ids behind the last separator of a file form a document with ``closed`` false; an
    odd byte at the end is left out, as are empty files.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = materialize(block_ends(files, end_id, token_bytes, block_tokens), "token-blocks").withColumns({
        "opened": F.coalesce(F.max("last").over(before), F.lit(-1)) + 1,
        "document": F.coalesce(F.sum("hits").over(before), F.lit(0)),
        "is_last": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()})
    size = F.col("block") * block_tokens + F.col("tokens")
    starts = F.expr("concat(array(opened), transform(slice(ends, 1, cast(hits as int) - 1), e -> e + 1))")
    closed = scanned.where("hits > 0").withColumn("starts", starts).select(
        "file", "document", F.posexplode(F.arrays_zip("starts", "ends")).alias("i", "d")).select(
        "file", (F.col("document") + F.col("i")).alias("document"), F.col("d.starts").alias("start"),
        (F.col("d.ends") - F.col("d.starts")).alias("tokens"), F.lit(True).alias("closed"))
    rest = F.coalesce(F.col("last") + 1, F.col("opened"))
    return closed.unionByName(scanned.where(F.col("is_last") & (rest < size)).select(
        "file", (F.col("document") + F.col("hits")).alias("document"), rest.alias("start"), (size - rest).alias("tokens"),
        F.lit(False).alias("closed")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Name and content of every token file in a folder (each file at most 2 GB)."""
    return spark.read.format("binaryFile").load(path).select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
