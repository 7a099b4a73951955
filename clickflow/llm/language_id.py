"""Language of web texts by Bayesian evidence fusion.

The likelihood of the text is combined with the declared markup language, the address
suffix and a prior for the host.  How far each source can be trusted is counted from the
data.  Host priors are smoothed by their domain, and domains by all pages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import materialize, read_columns, sample_texts

BITS = 16
LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Hashed runs of three letters or white space, lower-cased.

    Numbers, marks and punctuation look alike in all languages and are left out.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    if len(codes) < 3:
        return np.empty(0, np.int64)
    other = (codes > 32) & (codes < 97) | (codes > 122) & (codes < 0xC0)
    plain = ~(other[:-2] | other[1:-1] | other[2:])
    h = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    h = h[plain]
    return ((h ^ h >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - BITS)).astype(np.int64)


def text_model(texts: DataFrame, languages: tuple[str, ...] = LANGUAGES, max_rows: int = 20_000) -> np.ndarray:
    """Log probability of every trigram bucket in each language, learned from ``texts(text, lang)``.

    About ``max_rows`` rows are used, picked by a hash of the text.  The extra last column is
    the unknown language, in which all buckets are equally likely.
    """
    known = texts.select(F.col("text").cast("string"), F.lower(F.split("lang", "[-_]")[0]).alias("lang")).where(
        F.col("lang").isin(*languages) & F.col("text").isNotNull())
    known, _ = sample_texts(known, "lang", max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {lang: np.zeros(1 << BITS, np.int64) for lang in languages}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                seen[lang.as_py()] += np.bincount(trigrams(text.as_py()), minlength=1 << BITS)
        for i, counts in enumerate(seen.values()):
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used * len(languages) + i), pa.array(counts[used])], names=["cell", "n"])

    # At most one row per bucket and language reaches the driver.
    cells = known.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << BITS) * len(languages))
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"]
    counts = counts.reshape(-1, len(languages)) + 0.1
    return np.column_stack([np.log(counts / counts.sum(0)), np.full(1 << BITS, -BITS * np.log(2))]).astype(np.float32)


def text_evidence(pages: DataFrame, model: np.ndarray, languages: tuple[str, ...], strength: float) -> DataFrame:
    """Replace ``text`` by ``fit``, its log likelihood in each language (the unknown one last).

    Neighbouring trigrams say much the same, so the mean over the whole text counts as
    ``strength`` independent ones, or fewer for a short text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            fits = []
            for text in batch.column("text"):
                grams = trigrams(text.as_py() or "")
                fits.append(table[grams].mean(0, np.float64) * min(strength, len(grams) / 3) if len(grams)
                            else np.zeros(len(languages) + 1))
            rest = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(fits, pa.list_(pa.float64()))],
                                             names=[*rest, "fit"])

    return pages.mapInArrow(run, ", ".join([*fields, "fit array<double>"]))


def identify(pages: DataFrame, model: np.ndarray, languages: tuple[str, ...] = LANGUAGES, strength: float = 30.0,
             weight: float = 5.0) -> DataFrame:
    """``(id, language, confidence)`` for every row of ``pages(id, text, declared, suffix, host, domain)``.

    ``declared`` is a language tag; ``suffix`` the end of the address; ``domain`` groups
    hosts.  Missing evidence (null) speaks for no language.  Prior counts leave out the
    row's own text, and a parent's distribution counts as ``weight`` texts.  ``language``
    is ``und`` when the unknown language is likeliest.
    """
    names = [*languages, UNKNOWN]
    declared = F.lower(F.split("declared", "[-_]")[0])
    keyed = pages.select("id", "text", declared.alias("declared"), F.lower("suffix").alias("suffix"),
                         F.lower("host").alias("host"), F.lower("domain").alias("domain"))
    seen = text_evidence(keyed, model, languages, strength)
    fit = lambda i: F.col("fit")[i]
    top = reduce(F.greatest, [fit(i) for i in range(len(names))])
    total = reduce(Column.__add__, [F.exp(fit(i) - top) for i in range(len(names))])
    seen = materialize(seen.withColumns({f"p_{n}": F.exp(fit(i) - top) / total for i, n in enumerate(names)}), "evidence")

    def grouped(level: str, rows: DataFrame, source: str, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(f"{source}_{n}").alias(f"{level}_{n}") for n in names])

    # Written first, so that the joins below have plain inputs and can split a host with very many pages.
    hosts = materialize(grouped("host", seen.where("host is not null"), "p", "host", "domain"), "hosts")
    domains = materialize(grouped("domain", hosts, "host", "domain"), "domains")
    overall = grouped("all", domains, "domain").first()
    share = {n: ((overall[f"all_{n}"] or 0) + 1) / (sum(overall[f"all_{m}"] or 0 for m in names) + len(names)) for n in names}
    by_host = materialize(hosts.drop("domain").groupBy("host").agg(*[F.sum(f"host_{n}").alias(f"host_{n}") for n in names]), "host-priors")
    joined = seen.join(by_host, "host", "left").join(domains, "domain", "left")
    for source in ("declared", "suffix"):
        joined = joined.join(grouped(source, seen.where(F.col(source).isNotNull()), "p", source), source, "left")

    count = lambda level, n: F.greatest(F.coalesce(F.col(f"{level}_{n}") - F.col(f"p_{n}"), F.lit(0.0)), F.lit(0.0))
    size = lambda level: reduce(Column.__add__, [count(level, n) for n in names])
    scores = []
    for i, n in enumerate(names):
        domain = (count("domain", n) + weight * F.lit(share[n])) / (size("domain") + weight)
        host = (count("host", n) + weight * domain) / (size("host") + weight)
        # How much likelier this tag or suffix is in the language than at large.
        hints = [F.log((count(s, n) + weight * F.lit(share[n])) / (size(s) + weight) / F.lit(share[n])) for s in ("declared", "suffix")]
        scores.append(F.struct((fit(i) + F.log(host) + hints[0] + hints[1]).alias("score"), F.lit(n).alias("language")))
    ranked = joined.select("id", F.array(*scores).alias("scores")).withColumn("best", F.array_max("scores"))
    rest = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s["score"] - F.col("best.score")))
    return ranked.select("id", F.col("best.language").alias("language"), (1 / rest).alias("confidence"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Visible text, declared language and address parts of ``pages(page_id, url, html)``."""
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    parts = F.split("host", r"\.")
    return pages.select(
        F.col("page_id").cast("long").alias("id"), F.regexp_replace("html", hidden, " ").alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z-]+)", 1), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host")).withColumns({
            "suffix": F.element_at(parts, -1), "domain": F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2), ".")})


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every crawled page."""
    model = text_model(read_columns(spark, data_dir, "documents", "text", "lang"))
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    return identify(page_evidence(pages), model).withColumnRenamed("id", "page_id")
