"""Document fingerprints from spot signatures.

A spot signature is a chain of content words that follows a common word, the anchor.
Running text is full of anchors while menus and notices have few, so the signatures stand
for the article and not for the page around it.  Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words that open a chain: articles, forms of "to be", conjunctions and prepositions.
ANCHORS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "fr": "au des du en est et la le les par pour qui que sur un une",
    "de": "das dem den der des die ein eine für im ist mit und von zu",
    "es": "al como con de del el es la las los para por se un una y",
}
CHAIN, REACH = 2, 12


def spot_signatures(text: Column, anchors: dict[str, str] = ANCHORS) -> Column:
    """Sorted distinct 32-bit hashes of the spot signatures of ``text``.

    A signature is an anchor with the next two content words, looked for among the
    next twelve words.  A text without any, such as a list of names, has a signature for
    every run of three words instead.  A null text counts as empty.
    """
    common = sorted({w for words in anchors.values() for w in words.split()})
    plain = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chains(all_words: Column) -> Column:
        def chain(word: Column, at: Column) -> Column:
            content = F.filter(F.slice(all_words, at + 2, REACH), lambda w: ~w.isin(common))
            return F.when(word.isin(common) & (F.size(content) > 0), F.hash(word, F.slice(content, 1, CHAIN)))

        return F.array_compact(F.transform(all_words, chain))

    def runs(all_words: Column) -> Column:
        last = F.greatest(F.size(all_words) - CHAIN, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda at: F.hash(F.slice(all_words, at, CHAIN + 1)))

    # One-element arrays bind the words and the chains once for all their uses.
    found = F.transform(F.array(words), lambda w: F.struct(w.alias("words"), chains(w).alias("chains")))
    return F.transform(found, lambda f: F.array_sort(F.array_distinct(
        F.when(F.size(f["chains"]) > 0, f["chains"]).otherwise(runs(f["words"])))))[0]


def fingerprint(signatures: Column) -> Column:
    """The signature set as text: eight hexadecimal digits per signature, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lower(F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets (0 to 1)."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def length_class(size: Column, threshold: float) -> Column:
    """Sets at least ``threshold`` similar lie in the same or in neighbouring classes."""
    return F.floor(F.log(size) / F.lit(-1.0) / F.log(F.lit(threshold))).cast("int")


def similar_pairs(sets: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(id_a, id_b, similarity)`` with ``id_a < id_b`` for signature sets at least ``threshold`` alike.

    ``sets`` has ``id`` and ``signatures``.  Equal sets are compared once and named by their
    smallest id, so a group of copies adds no pairs (see :func:`copies`).  Sets are partitioned
    by length class, since sets of too different lengths cannot be similar, and
    within a class by the signatures of their prefix: ordered from rare to common, similar
    sets share one of the first.  Null ids are left out.
    """
    distinct = sets.where("id is not null").groupBy("signatures").agg(F.min("id").alias("id"))
    spread = distinct.select("id", F.explode("signatures").alias("s"))
    ranked = spread.join(spread.groupBy("s").agg(F.count("*").alias("n")), "s")
    ordered = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "s"))).alias("o"))
    size = F.size("o")
    keep = (size - F.ceil(size * threshold) + 1).cast("int")
    prefix = ordered.select("id", size.alias("size"), length_class(size, threshold).alias("class"),
                            F.explode(F.slice("o", F.lit(1), keep)).alias("p")).select("id", "size", "class", "p.s")
    probe = prefix.withColumn("class", F.explode(F.array(F.col("class"), F.col("class") + 1)))
    a, b = probe.alias("a"), prefix.alias("b")
    within = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id")))
    near = (a.join(b, (F.col("a.s") == F.col("b.s")) & (F.col("a.class") == F.col("b.class")) & within
                   & (F.col("a.size") >= F.col("b.size") * threshold - 1e-9))
            .select(F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b")).distinct())
    side = lambda n: distinct.select(F.col("id").alias(f"id_{n}"), F.col("signatures").alias(f"set_{n}"))
    scored = near.join(side("a"), "id_a").join(side("b"), "id_b").withColumn("similarity", likeness(F.col("set_a"), F.col("set_b")))
    return scored.where(F.col("similarity") >= threshold).select("id_a", "id_b", "similarity")


def copies(sets: DataFrame) -> DataFrame:
    """``(id, first_id)``: the smallest id with the same signature set, for every row."""
    return sets.join(sets.groupBy("signatures").agg(F.min("id").alias("first_id")), "signatures").select("id", "first_id")


def compare_edits(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``texts(doc_id, signatures, edited, next_signatures)`` and how alike they are."""
    bound = texts.withColumn("edited_signatures", spot_signatures(F.col("edited")))
    own = F.col("signatures")
    return bound.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(own).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_signatures")).alias("near_edited"), likeness(own, F.col("next_signatures")).alias("near_next"))
