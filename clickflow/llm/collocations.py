"""Phrases whose words belong together, from suffix sorting with early abandonment.

Leading words and word pairs are counted over the whole corpus first.  Suffixes that begin with a
rare pair are abandoned; the others are cut before their first rare pair and sorted by multikey
three-way quicksort within each task.  The sizes of its equal partitions are the phrase counts of that
task.  They are routed by phrase, their sums are the counts of the corpus, and rare phrases end there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickflow.llm.common import materialize, read_columns
from clickflow.operators.topn import top_n

# A-Z in lower case, a tab as a space, and whatever ends a piece as a line feed.
TABLE = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
END = b"."  # stands between pieces; no word holds it
CHUNK_BYTES = 12_000_000
SMALL = 48  # partitions of fewer suffixes are counted directly
ROUTE_BITS = 10  # partial counts travel to 2 ** ROUTE_BITS groups
HELD = 4_000_000  # different keys that a task holds at a time
PHRASE = ["lang", "phrase"]


class Chunk:
    """Some texts of one language as an array of word numbers, with a hash of every word and of every pair."""

    def __init__(self, lang: str, texts: list[bytes]):
        words = b"\n".join([*texts, b""]).translate(TABLE).replace(b"\n", b" . ").split()
        coded = pa.array(words, pa.binary()).dictionary_encode()
        self.ids, self.names = coded.indices.to_numpy().astype(np.int32), coded.dictionary.to_pylist()
        self.end = self.names.index(END)
        seed = xxh3_64_intdigest(lang.encode())
        hashes = np.array([xxh3_64_intdigest(w, seed) for w in self.names], np.uint64)
        self.words, self.pairs = hashes, mixed(hashes[self.ids[:-1]], hashes[self.ids[1:]])
        inside = self.ids != self.end
        self.paired = inside[:-1] & inside[1:]

    def leading(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the distinct words and pairs, and how often each occurs."""
        counts = np.bincount(self.ids, minlength=len(self.names))
        counts[self.end] = 0
        pairs, n = np.unique(self.pairs[self.paired], return_counts=True)
        return np.concatenate([self.words[counts > 0], pairs]), np.concatenate([counts[counts > 0], n])

    def phrases(self, frequent: np.ndarray, most: int) -> Counter:
        """How often each phrase of up to ``most`` words occurs, if its words and pairs may be frequent."""
        counts = np.bincount(self.ids, minlength=len(self.names))
        counts[self.end] = 0
        found = Counter({(i,): int(counts[i]) for i in np.flatnonzero(passes(frequent, self.words) & (counts > 0)).tolist()})
        found[()] = int(counts.sum())
        linked = self.paired & passes(frequent, self.pairs)
        # How many words a suffix has before its first rare pair.
        reach = np.ones(len(self.ids), np.int8)
        for _ in range(most - 1):
            reach[:-1] = np.where(linked, np.minimum(reach[1:] + 1, most), 1)
        count_partitions(self.ids, reach, np.flatnonzero(linked), most, found)
        return found


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    h = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + np.uint64(0x7F4A7C15F39CC060))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in ``bits``, a power of two of 64-bit words."""
    slots = hashes & np.uint64(len(bits) * 64 - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def count_partitions(ids: np.ndarray, reach: np.ndarray, suffixes: np.ndarray, most: int, found: Counter) -> None:
    """Multikey three-way quicksort of ``suffixes``, to the depth that each one reaches.

    A partition of suffixes that agree in their first words is one phrase, and its size is added to ``found``.
    """
    todo = [((), suffixes)]
    while todo:
        phrase, part = todo.pop()
        depth = len(phrase)
        if len(part) < SMALL:
            for at, end in zip(part.tolist(), reach[part].tolist()):
                words = tuple(ids[at:at + end].tolist())
                for n in range(max(depth + 1, 2), end + 1):
                    found[words[:n]] += 1
            continue
        keys = ids[part + depth]
        sample = np.sort(keys[::len(keys) // 31 + 1])
        pivot = sample[len(sample) // 2]
        less, equal = keys < pivot, keys == pivot
        todo += [(phrase, part[less]), (phrase, part[~less & ~equal])]
        same, longer = part[equal], (*phrase, int(pivot))
        if depth:
            found[longer] += len(same)
        if depth + 1 < most:
            todo.append((longer, same[reach[same] > depth + 1]))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Chunk]]:
    """The texts of ``(lang, text)`` by language, about ``CHUNK_BYTES`` at a time; longer texts stay whole."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_py())
            size += len(held[lang][-1])
            if size > CHUNK_BYTES:
                yield from ((name, Chunk(name, texts)) for name, texts in held.items())
                held, size = {}, 0
    yield from ((name, Chunk(name, texts)) for name, texts in held.items())


def routed(keys: pa.Array, counts: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    """One row for each route with its keys and their counts."""
    order = np.argsort(routes, kind="stable")
    used, starts = np.unique(routes[order], return_index=True)
    ends = pa.array(np.append(starts, len(order)), pa.int32())
    lists = (pa.ListArray.from_arrays(ends, x.take(pa.array(order))) for x in (keys, pa.array(counts, pa.int64())))
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *lists], names=["route", "keys", "counts"])


def total_counts(parts: DataFrame, kind: str, min_count: int) -> DataFrame:
    """``(key, n)``: the sums of ``parts(route, keys, counts)`` that reach ``min_count``.

    All counts of a key take the same route, so rare keys are abandoned as soon as a route's end is seen.  A route
    with more than ``HELD`` different keys is passed on in parts, and the last sum decides.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(tables: list[pa.Table]) -> pa.Table:
            return pa.concat_tables(tables).group_by("key", use_threads=False).aggregate([("n", "sum")]).rename_columns(["key", "n"])

        held, size, route, whole = [], 0, None, True
        for batch in batches:
            ids = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(ids)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                if held and ids[start] != route:
                    found = summed(held)
                    yield from (found.filter(pc.greater_equal(found["n"], min_count)) if whole else found).to_batches()
                    held, size, whole = [], 0, True
                route, part = ids[start], batch.slice(start, end - start)
                held.append(pa.table({"key": part.column(1).flatten(), "n": part.column(2).flatten()}))
                size += len(held[-1])
                if size > 2 * HELD:
                    held = [summed(held)]
                    size = len(held[0])
                    if size > HELD:
                        yield from held[0].to_batches()
                        held, size, whole = [], 0, False
        if held:
            found = summed(held)
            yield from (found.filter(pc.greater_equal(found["n"], min_count)) if whole else found).to_batches()

    sums = parts.repartition("route").sortWithinPartitions("route").mapInArrow(run, f"key {kind}, n long")
    return sums.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_bits(texts: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """A bit for every word and pair that occurs ``min_count`` times, found by its hash.

    The array has a fixed size.  Where two hashes share a bit a rare pair may pass, which costs time and
    changes no count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunks(batches):
            keys, counts = chunk.leading()
            yield routed(pa.array(keys.view(np.int64)), counts, (keys >> np.uint64(64 - ROUTE_BITS)).astype(np.int64))

    frequent = total_counts(texts.mapInArrow(run, "route long, keys array<long>, counts array<long>"), "long", min_count)
    slot = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    found = (frequent.groupBy(F.shiftright(slot, 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def phrase_counts(docs: DataFrame, most: int = 5, min_count: int = 100, bits: int = 26) -> DataFrame:
    """``(lang, phrase, words, n)`` of all phrases of one to ``most`` words that occur ``min_count`` times.

    The row with 0 words has the number of all words of the language, if that reaches ``min_count``.  ``docs`` has
    ``lang`` (null: ``und``) and ``text``.
    """
    texts = docs.where("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                                                  F.col("text").cast("string").cast("binary").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_bits(texts, min_count, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in chunks(batches):
            found = chunk.phrases(frequent.value, most)
            keys = [b"%s\n%s" % (lang.encode(), b" ".join([chunk.names[w] for w in phrase])) for phrase in found]
            yield routed(pa.array(keys, pa.binary()).cast(pa.string()), np.fromiter(found.values(), np.int64, len(found)),
                         np.fromiter(map(crc32, keys), np.int64, len(keys)) >> (32 - ROUTE_BITS))

    sums = total_counts(texts.mapInArrow(run, "route long, keys array<string>, counts array<long>"), "string", min_count)
    phrase = F.substring_index("key", "\n", -1)  # phrases have no line feed
    return sums.select(F.expr("left(key, char_length(key) - char_length(substring_index(key, '\n', -1)) - 1)").alias("lang"),
                       phrase.alias("phrase"), F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("words"), "n")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Candidates of ``counts`` with their weakest cut: ``a`` of the phrase, ``l`` and ``r`` of its parts, ``n`` of all words."""
    words = F.split("phrase", " ")
    cut = counts.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        *PHRASE, "words", F.col("n").alias("a"), "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    side = lambda part, n: counts.where("words > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    total = counts.where("words = 0").select("lang", "n")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    parts = cut.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(total, "lang")
    parts = parts.withColumns({"top": wide("a") * F.lit(1000) * F.col("n"), "bottom": wide("l") * F.col("r")})
    lowest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r", "a", "n")).alias("c")
    return parts.groupBy(*PHRASE, "words").agg(lowest).select(*PHRASE, "words", "c.a", "c.l", "c.r", "c.n", "c.score")


def without_fragments(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases inside a longer candidate that has at least ``percent`` of their occurrences.

    Phrases in between occur at least as often as the longest, so comparing those one word longer is enough.
    """
    words, size = F.split("phrase", " "), F.col("words") - 1
    inner = F.array(*[F.array_join(F.slice(words, F.lit(i), size), " ") for i in (1, 2)])
    covers = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    covers = covers.groupBy(*PHRASE).agg(F.max("longer").alias("longer"))
    kept = F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))
    return candidates.join(covers, PHRASE, "left").where(kept).drop("longer")


def collocations(docs: DataFrame, most: int = 5, min_count: int = 100, percent: int = 100, limit: int = 2000) -> DataFrame:
    """The best ``limit`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what white space separates in lower-cased (A-Z) text; phrases don't cross punctuation or line ends.
    A phrase's score is a thousand times its count against the count expected of its two parts, at the cut where
    that is lowest.  Null texts count as empty, repeated rows each count, and a table without phrases gives no rows.
    """
    counts = materialize(phrase_counts(docs, most, min_count), "phrase-counts")
    best = top_n(without_fragments(score_cuts(counts), percent), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], limit,
                 "rank", salt_col="phrase")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the documents, per language."""
    return collocations(read_columns(spark, data_dir, "documents", "lang", "text"))
