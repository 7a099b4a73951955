"""Near-duplicate documents by SimHash with deletion-variant signatures.

A 64-bit fingerprint is cut into two segments.  Fingerprints at most three bits apart
differ by at most one bit in one of them, so they share a variant of that segment with
one bit blanked.  Equal variants meet in one shuffle and are verified there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns
from clickflow.llm.components import connected_components

SEED = 42
CHUNK = 1 << 16  # shingles hashed at a time, which bounds the memory for long texts


def simhash(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``, letters A-Z lower-cased.

    A bit is set if more than half of the shingle hashes have it.  Fewer words make one
    shingle; no words give 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, stops = np.concatenate([[0], ends[:-size]]), ends[size - 1:] - 1
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(stops), CHUNK):
        pairs = zip(starts[at:at + CHUNK].tolist(), stops[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(id, bits)`` for every row of ``docs(id, text)``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(text.as_py() or "", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["id", "bits"])

    return docs.select(F.col("id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "id long, bits long")


def spanning_links(members: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all ``members`` within ``distance`` bits of each other, at most one per member.

    Walks each component and drops the members it has reached, so a dense group of
    near copies is used up after a few comparisons with the rest.
    """
    rest = members
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= distance
            if near.any():
                yield root, rest[near]
                frontier.extend(rest[near])
                rest = rest[~near]


def link_variants(distance: int):
    """Task that reads ``(variant, bits)`` sorted by variant and emits verified links ``(a, b)``."""

    def links(variant: int, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        segment, blank = divmod(variant >> 32, 32)
        blanked = members >> np.uint64(32 * segment + blank) & np.uint64(1)
        # Members equal in this segment meet under all its variants; the first one serves them.
        if blank == 0 or blanked.min() != blanked.max():
            yield from spanning_links(members, distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, held = None, []  # the last variant may go on in the next batch
        for batch in batches:
            keys, bits = (np.asarray(batch.column(i)) for i in (0, 1))
            if not len(keys):
                continue
            bits = bits.view(np.uint64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            found = []
            if open_key == keys[0]:
                held.append(bits[:cuts[1]])
                cuts = cuts[1:]
            if len(cuts) > 1:
                if held:
                    found += links(open_key, np.concatenate(held))
                for i in np.flatnonzero(np.diff(cuts[:-1]) > 1):
                    found += links(int(keys[cuts[i]]), bits[cuts[i]:cuts[i + 1]])
                open_key, held = int(keys[-1]), [bits[cuts[-2]:]]
            yield edge_batch(found)
        if held:
            yield edge_batch(list(links(open_key, np.concatenate(held))))

    return run


def edge_batch(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    a = [np.full(len(near), root, np.uint64) for root, near in found]
    columns = [np.concatenate(x or [np.empty(0, np.uint64)]).view(np.int64) for x in (a, [near for _, near in found])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(id, bits, component_id)``: documents linked by fingerprints at most ``distance`` bits apart.

    ``docs`` has ``id`` (long) and ``text``; ``component_id`` is the smallest id reachable over
    links.  Equal fingerprints are indexed once, so groups of copies of any size cost one
    entry.  Two segments with one blank serve distances up to 3.  A null id never names a
    component unless all ids in it are null; repeated rows are kept.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two segments with one blanked bit find distances from 0 to 3")
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first_id"))
    variants = F.expr("flatten(transform(sequence(0, 1), s -> transform(sequence(0, 31), b -> "
                      "shiftleft(cast(32 * s + b as bigint), 32) | "
                      "(shiftrightunsigned(bits, 32 * s) & 4294967295L & ~shiftleft(1L, b)))))")
    index = distinct.select(F.explode(variants).alias("variant"), "bits")
    links = index.repartition("variant").sortWithinPartitions("variant").mapInArrow(
        link_variants(distance), "a long, b long")
    members = connected_components(links).withColumnRenamed("node", "bits").join(distinct, "bits")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = members.join(names, "component").select("bits", "component_id")
    # Written first, so that the last join has plain inputs and can split a fingerprint with very many copies.
    named = materialize(distinct.join(linked, "bits", "left").select(
        "bits", F.coalesce("component_id", "first_id").alias("component_id")), "groups")
    return prints.join(named, "bits").select("id", "bits", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in the corpus."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "id")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"),
                                        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
