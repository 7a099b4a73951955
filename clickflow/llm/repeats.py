"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor, a short piece picked by its content alone,
so equal strings have equal anchors.  Counting anchors with their surroundings settles the
strings in exact copies.  The surroundings that differ meet by anchor; there the
Burrows-Wheeler transforms of small shards are merged by refining their interleave step by step,
which yields common prefixes and with them the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import WorkTables, materialize, read_columns, with_place

LENGTH, PIECE = 200, 64  # bytes of a repeated string, and of an anchor
SYMBOL = 8  # bytes that the transforms treat as one symbol; divides LENGTH
MERGE_BYTES = 1 << 16  # surroundings merged at a time, whole anchors together; fits a core's cache
TOGETHER = 4096  # differing surroundings of one anchor merged at a time; more are regrouped first
CHUNK = 1 << 22  # bytes searched for anchors at a time
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def anchors(text: bytes) -> Iterator[tuple[int, int, int]]:
    """``(at, low, high)``: the piece at ``at`` is the anchor of the strings that start in ``low..high``.

    The anchor of a string is its piece with the smallest hash, the leftmost of equals.
    """
    for base in range(0, len(text) - LENGTH + 1, CHUNK):
        codes = BYTE_CODES[np.frombuffer(text[base:base + CHUNK + LENGTH - 1], np.uint8)]
        width = 1
        while width < PIECE:  # hashes of twice the width from pairs of neighbours
            codes = codes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + codes[width:]
            width *= 2
        codes = (codes ^ codes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
        best = codes & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(codes), dtype=np.uint64)
        pieces, width = LENGTH - PIECE + 1, 1
        while 2 * width <= pieces:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        if width < pieces:
            best = np.minimum(best[:width - pieces], best[pieces - width:])
        at = (best & np.uint64(0xFFFFFF)).astype(np.int64)
        low = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        high = np.append(low[1:] - 1, len(at) - 1)
        yield from zip((at[low] + base).tolist(), (low + base).tolist(), (high + base).tolist())


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def anchor_table(docs: DataFrame) -> DataFrame:
    """One row per anchor of ``docs(place, text)`` with hashes of its piece and of its surroundings."""
    digest = xxhash.xxh64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                rows += [(place, low, high, signed(digest(text[at:at + PIECE])),
                          signed(digest(text[low:high + LENGTH], at - low))) for at, low, high in anchors(text)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 5, kinds)],
                                             names=["place", "low", "high", "anchor", "around"])

    return docs.mapInArrow(run, "place long, low int, high int, anchor long, around long")


def shard_transform(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of one surrounding: symbols, links to the preceding rows, and starts.

    The text is read as ``SYMBOL``-byte symbols from each of its first ``SYMBOL`` bytes on, so every
    byte starts a suffix.  Symbol 0 ends a string.
    """
    n = len(text)
    starts = np.array(sorted(range(n + 1), key=[text[i:i + LENGTH] for i in range(n + 1)].__getitem__))
    symbols = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        symbols = symbols[:-width] << np.uint64(8 * width) | symbols[width:]
    # The last SYMBOL places hold the empty suffixes, each behind the string of its phase.
    wraps = starts < SYMBOL
    before = np.where(wraps, n - (n - starts) % SYMBOL, starts - SYMBOL)
    rows = np.empty(n + 1, np.int64)
    rows[starts] = np.arange(n + 1)
    return np.where(wraps, 0, symbols[np.where(wraps, 0, before)] + np.uint64(1)), rows[before], starts


def stable_order(ranks: np.ndarray) -> np.ndarray:
    """Stable sorting order of ranks below 2**32, in passes of 16 bits."""
    order = np.argsort(ranks.astype(np.uint16), kind="stable")
    if ranks.max(initial=0) >> 16:
        order = order[np.argsort((ranks >> 16).astype(np.uint16)[order], kind="stable")]
    return order


def repeated_starts(texts: list[bytes]) -> list[np.ndarray]:
    """For each text the places whose next ``LENGTH`` bytes also start at another place of any text.

    Merges the texts' transforms.  The interleave starts as one shard after the other.  Every
    round orders it by one more symbol, taking the rows in their present order and
    following each to the row before it, so no suffix is compared again.  Rows still in one
    group after ``r`` rounds have ``r`` symbols in common.
    """
    shards = [shard_transform(t) for t in texts]
    sizes = np.array([len(t) + 1 for t in texts])
    bases = np.cumsum(sizes) - sizes
    ranks = np.unique(np.concatenate([s[0] for s in shards]), return_inverse=True)[1].astype(np.uint32)
    previous = np.concatenate([s[1] + base for s, base in zip(shards, bases)]).astype(np.int32)
    order, group = np.arange(len(ranks), dtype=np.int32), np.zeros(len(ranks), np.int32)
    for _ in range(LENGTH // SYMBOL):
        symbols = ranks[order]
        by_symbol = stable_order(symbols)
        symbols, group = symbols[by_symbol], group[by_symbol]
        order = previous[order[by_symbol]]
        group = np.concatenate([[0], np.cumsum((symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1]), dtype=np.int32)])
    repeated = np.zeros(len(ranks), bool)
    repeated[order] = np.bincount(group)[group] > 1
    return [np.sort(s[2][repeated[base:base + size] & (s[2] <= size - 1 - LENGTH)])
            for s, base, size in zip(shards, bases, sizes)]


def merge_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the surroundings ``(anchor, place, low, single, text)``, sorted by anchor."""
    held: list[tuple] = []
    size = 0

    def spans() -> pa.RecordBatch:
        found = []
        for (_, place, low, single, _), starts in zip(held, repeated_starts([row[4] for row in held]) if held else ()):
            if single and len(starts):
                cuts = np.flatnonzero(np.diff(starts) > LENGTH)
                found += [(place, low + int(a), low + int(b) + LENGTH)
                          for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, -1)])]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*found)] or [[]] * 3, SPAN_TYPES)],
                                          names=["place", "first", "last"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= MERGE_BYTES and row[0] != held[-1][0]:
                yield spans()
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    yield spans()


SURROUNDING = "anchor long, place long, low int, single boolean, text binary"
SPAN_TYPES = [pa.int64(), pa.int64(), pa.int64()]


def cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted surroundings out of ``(place, text, wanted)``."""
    for batch in batches:
        rows = []
        for place, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = text.as_buffer().to_pybytes()
            rows += [(w["anchor"], place, w["low"], w["single"], text[w["low"]:w["high"] + LENGTH]) for w in wanted]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 5, kinds)],
                                         names=["anchor", "place", "low", "single", "text"])


def narrow_surroundings(bits: int):
    """Split surroundings by the distance from a string's start to its anchor, in ranges of ``2**bits``.

    Strings of one range have bytes in common; their hash replaces ``anchor``, as equal strings agree in
    it.  ``at`` is the anchor's place in ``text``, null if not looked up yet.
    """
    digest = xxhash.xxh64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, place, low, single, text, at in zip(*(c.to_pylist() for c in batch.columns)):
                if at is None:
                    at = next(i for i in range(len(text)) if signed(digest(text[i:i + PIECE])) == anchor)
                nearest = at - len(text) + LENGTH
                for part in range(nearest >> bits, (at >> bits) + 1):
                    near, far = part << bits, (part + 1 << bits) - 1
                    common = signed(digest(text[at - near:at - far + LENGTH], part))
                    start = at - min(far, at)
                    piece = text[start:at - max(near, nearest) + LENGTH]
                    rows.append((common, place, low + start, single, piece, at - start, signed(digest(piece))))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 7, kinds)],
                                             names=["anchor", "place", "low", "single", "text", "at", "around"])

    return run


def regroup_surroundings(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated spans of frequent anchors' surroundings, and the undecided rest in groups of at most ``TOGETHER``.

    Each step halves the range of string starts, settles what became equal by counting, and drops
    what is alone.  In the last step a range is one string, so nothing is left undecided.
    """
    spans = rest = None
    texts = texts.withColumn("at", F.lit(None).cast("int"))
    for bits in reversed(range((LENGTH - PIECE).bit_length())):
        parts = materialize(texts.mapInArrow(narrow_surroundings(bits), f"{SURROUNDING}, at int, around long"), "narrowed")
        variants = materialize(parts.groupBy("anchor", "around").agg(
            *[F.first(c).alias(c) for c in ("place", "low", "text", "at")],
            (F.first("single") & (F.count("*") == 1)).alias("single"), F.count("*").alias("n")), "narrowed-variants")
        equal = parts.where("single").join(variants.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
            "place", F.col("low").cast("long").alias("first"), (F.col("low") + F.length("text")).cast("long").alias("last"))
        groups = materialize(variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("single").alias("open")).where(
            "variants > 1 and open"), "narrowed-groups")
        columns = "anchor", "place", "low", "single", "text"
        few = variants.join(groups.where(F.col("variants") <= TOGETHER).select("anchor"), "anchor").select(*columns)
        spans, rest = (equal, few) if spans is None else (spans.unionByName(equal), rest.unionByName(few))
        many = groups.where(F.col("variants") > TOGETHER).select("anchor")
        if many.isEmpty():
            break
        texts = variants.join(many, "anchor").select(*columns, "at")
    return spans, rest


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(place, first, last)``: byte spans of ``docs(place, text)`` made of repeated strings; they may overlap."""
    tables = WorkTables(docs.sparkSession)
    table = tables.write(anchor_table(docs), "anchors")
    # Written first, so that the join below has plain inputs and can split a frequent anchor.
    often = tables.write(table.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    # From here on only pieces that occur more than once.
    table = tables.write(table.join(often, "anchor"), "repeated-anchors")
    tables.drop("anchors", "frequent-anchors")
    around = table.groupBy("anchor", "around").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("place", "low", "high")])
    variants = tables.write(around, "surroundings")
    # Copies of a surrounding are repeated as a whole.
    copied = materialize(table.join(variants.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select(
        "place", F.col("low").cast("long").alias("first"), (F.col("high") + LENGTH).cast("long").alias("last")), "copied-spans")
    tables.drop("repeated-anchors")
    differing = tables.write(variants.groupBy("anchor").agg(F.count("*").alias("variants"), F.min("n").alias("least")).where(
        "variants > 1 and least = 1").select("anchor", "variants"), "differing-anchors")

    def surroundings(of: DataFrame) -> DataFrame:
        wanted = variants.join(of.select("anchor"), "anchor").groupBy("place").agg(F.collect_list(F.struct(
            "anchor", "low", "high", (F.col("n") == 1).alias("single"))).alias("wanted"))
        return docs.join(wanted, "place").select("place", "text", "wanted").mapInArrow(cut_surroundings, SURROUNDING)

    texts, many = surroundings(differing.where(F.col("variants") <= TOGETHER)), differing.where(F.col("variants") > TOGETHER)
    if not many.isEmpty():
        equal, rest = regroup_surroundings(surroundings(many))
        copied, texts = copied.unionByName(equal), texts.unionByName(rest)
    partly = materialize(texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        merge_surroundings, "place long, first long, last long"), "partly-repeated-spans")
    tables.drop("surroundings", "differing-anchors")
    return copied.unionByName(partly)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte that lies in a ``LENGTH``-byte string found more than once out of ``docs(doc_id, text)``.

    Returns ``(doc_id, n_bytes, n_removed, n_spans, kept)`` per row, with ``kept`` the remaining
    bytes.  Strings do not cross rows, and repeated rows count as repeats.  A null text is
    empty.  Rows are told apart by their place in the table.  At most ``TOGETHER`` differing surroundings
    of one anchor, of up to 336 bytes each, are held in memory together.
    """
    docs = with_place(docs.select("doc_id", "text")).select("place", F.col("doc_id").cast("long").alias("doc_id"),
                                                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spans = repeated_spans(docs.select("place", "text")).groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text, kept, at, runs = text.as_buffer().to_pybytes(), [], 0, 0
                for span in spans or ():
                    if span["first"] > at or not runs:
                        kept.append(text[at:span["first"]])
                        runs += 1
                    at = max(at, span["last"])
                kept = b"".join([*kept, text[at:]])
                rows.append((doc_id, len(text), len(text) - len(kept), runs, kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 5, kinds)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "place", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    docs = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
