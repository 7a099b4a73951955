"""Finding benchmark items inside training documents.

Windows as long as an item are fingerprinted by SimHash over weighted five-word shingles; a
document shorter than the item is one window.
An index of fingerprint blocks finds every item within the bit radius, and the exact
weighted similarity of the shingles decides.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import read_columns

SHINGLE = 5
BLOCKS, BLOCK_BITS = 8, 8
WEIGHT_BITS = 20  # of a shingle's hash, to look up its weight
MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"
words_of = re.compile(r"\w+").findall


def shingle_hashes(words: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(" ".join(words[i:i + SHINGLE])) for i in range(len(words) - SHINGLE + 1)], np.uint64)


def shingle_weights(items: DataFrame) -> np.ndarray:
    """Weight of a shingle by the first ``WEIGHT_BITS`` bits of its hash: the fewer of all ``items(item_id, text)`` hold it, the more.

    Only shingles of several items lower a weight, so the table keeps its size however many items there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(shingle_hashes(words)) for text in batch.column(1)
                     if len(words := words_of((text.as_py() or "").lower())) >= SHINGLE]
            hashes = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes)], names=["hash"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64())], names=["hash"])  # counts the items

    held = items.mapInArrow(run, "hash long").groupBy("hash").agg(F.count("*").alias("n")).where("n > 1 or hash is null")
    cell = F.shiftrightunsigned("hash", 64 - WEIGHT_BITS)
    most = {r.cell: r.n for r in held.groupBy(cell.alias("cell")).agg(F.max("n").alias("n")).collect()}
    total = most.pop(None, 0)
    holders = np.ones(1 << WEIGHT_BITS)
    holders[np.fromiter(most.keys(), np.int64, len(most))] = np.fromiter(most.values(), np.int64, len(most))
    return np.log1p(max(total, 1) / holders)


class ItemIndex:
    """Benchmark items by length and fingerprint block."""

    def __init__(self, items: list[tuple[int, str]], weights: np.ndarray, radius: int, similarity: float):
        self.weights, self.radius, self.similarity = weights, radius, similarity
        self.items: list[tuple[int, np.ndarray]] = []
        self.word_ids: dict[str, int] = {}
        self.by_block: dict[tuple[int, int, int], array] = defaultdict(lambda: array("I"))
        self.prints: list[int] = []
        near = [sum(1 << b for b in bits) for k in range(radius // BLOCKS + 1)
                for bits in combinations(range(BLOCK_BITS), k)]
        codes, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
        for item_id, text in items:
            words = words_of((text or "").lower())
            if len(words) < SHINGLE:
                continue
            hashes = shingle_hashes(words)
            mark = int(self.window_prints(hashes, np.array([0]), len(hashes))[0])
            for block in range(BLOCKS):
                value = mark >> BLOCK_BITS * block & 255
                for change in near:
                    self.by_block[len(words), block, value ^ change].append(len(self.items))
            self.items.append((item_id, hashes))
            self.prints.append(mark)
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], np.uint64)
            codes.append(self.codes(ids, np.arange(len(hashes))))
            sizes.append(np.full(len(hashes), len(words), np.int32))
        codes, sizes = np.concatenate(codes), np.concatenate(sizes)
        order = np.lexsort((sizes, codes))
        codes, sizes = codes[order], sizes[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (sizes[1:] != sizes[:-1])
        self.known, self.known_sizes = codes[new], sizes[new]  # a shingle, and the length of an item that holds it

    @staticmethod
    def codes(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A 64-bit code of the five word ids from each start."""
        code = np.zeros(len(starts), np.uint64)
        for i in range(SHINGLE):
            code = (code + ids[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return code

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        return self.weights[(hashes >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)]

    def window_prints(self, hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """SimHash of the ``size`` shingles from each start; a bit is the sign of its weighted votes."""
        weights = self.weights_of(hashes)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.concatenate([np.zeros((1, 64)), np.cumsum((2.0 * bits - 1) * weights[:, None], axis=0)])
        signs = votes[starts + size] - votes[starts] > 1e-9
        return np.packbits(signs, axis=1, bitorder="little").view("<u8")[:, 0]

    def windows(self, words: list[str], low: int, high: int, size: int) -> tuple[np.ndarray, list[int]]:
        """Shingles from ``low`` on, and fingerprints of the ``size``-word windows that start in ``low..high``."""
        hashes = shingle_hashes(words[low:high + size])
        return hashes, self.window_prints(hashes, np.arange(high - low + 1), size - SHINGLE + 1).tolist()

    def weighted_similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weight that the shingles of ``a`` and ``b`` share, repeats included, by that of all."""
        a, b = Counter(a.tolist()), Counter(b.tolist())
        either = a | b
        weights = self.weights_of(np.fromiter(either, np.uint64, len(either)))
        shared = np.fromiter((min(a[h], b[h]) for h in either), np.int64, len(either))
        return float(weights @ shared / (weights @ np.fromiter(either.values(), np.int64, len(either))))

    def search(self, text: str) -> Iterator[tuple[int, float, int, int]]:
        """``(item_id, similarity, first_word, n_words)`` of the best window for each item found in ``text``."""
        words = words_of(text.lower())
        if len(words) < SHINGLE or not len(self.known):
            return
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), np.uint64, len(words))
        known = ids > 0
        starts = len(words) - SHINGLE + 1
        # A window without a single shingle of any item has similarity 0 to all of them.
        hits = np.flatnonzero(np.logical_and.reduce([known[i:i + starts] for i in range(SHINGLE)]))
        if not len(hits):
            return
        codes = self.codes(ids, hits)
        low, high = np.searchsorted(self.known, codes), np.searchsorted(self.known, codes, "right")
        found = high > low
        reach = defaultdict(list)
        for at, a, b in zip(hits[found].tolist(), low[found].tolist(), high[found].tolist()):
            for size in self.known_sizes[a:b].tolist():
                reach[size].append(at)
        best: dict[int, tuple[float, int, int]] = {}
        whole = self.windows(words, 0, 0, len(words)) if max(reach, default=0) > len(words) else None
        for size, anchors in reach.items():
            span = min(size, len(words))
            anchors = np.array(anchors)
            for group in np.split(anchors, np.flatnonzero(np.diff(anchors) > size) + 1):
                low = max(0, group[0] - size + SHINGLE)
                high = min(len(words) - span, group[-1])
                if low > high:
                    continue
                hashes, prints = whole if size > len(words) else self.windows(words, low, high, size)
                for step, mark in enumerate(prints):
                    near = {n for b in range(BLOCKS) for n in self.by_block.get((size, b, mark >> BLOCK_BITS * b & 255), ())}
                    for n in near:
                        if (self.prints[n] ^ mark).bit_count() <= self.radius:
                            score = self.weighted_similarity(hashes[step:step + span - SHINGLE + 1], self.items[n][1])
                            if score >= self.similarity and score > best.get(n, (0,))[0]:
                                best[n] = (score, int(low) + step, span)
        for n, (score, first, size) in best.items():
            yield self.items[n][0], score, first, size


def benchmark_matches(docs: DataFrame, items: DataFrame, radius: int = 23, similarity: float = 0.8,
                      block_bytes: int = 8_000_000) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: items of ``items(item_id, text)`` found in
    ``docs(doc_id, text)``, each with its most similar window.

    At a similarity of 0.8 fingerprints differ by 10 bits on average, with a deviation of 3.  The
    radius is the largest at which some block still differs by two bits or fewer.  The
    items are taken in blocks of about ``block_bytes`` of text, each searched for in all
    documents, so what a task holds does not grow with the benchmark.  Shingle weights are counted
    over the whole benchmark and do not depend on the blocks.  Items of fewer than
    five words have no shingle and match nothing; null texts count as empty; a repeated
    document row or item row gives its matches again.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def scan(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, weights.value, radius, similarity)
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for match in index.search(text.as_py() or "")]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*zip(*rows)] or [[]] * 5, kinds)],
                                                 names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return run

    weights, found = spark.sparkContext.broadcast(shingle_weights(items)), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        matches = docs.mapInArrow(scan(shared), MATCHES)
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the corpus, by document."""
    return benchmark_matches(read_columns(spark, data_dir, "documents", "doc_id", "text"),
                             read_columns(spark, data_dir, "benchmark", "item_id", "text"))
