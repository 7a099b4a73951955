"""Archives, token files and spot signatures."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm.spotsigs import likeness, similar_pairs, spot_signatures
from clickflow.llm.token_files import document_lengths
from clickflow.llm.warc import archive_pages


def test_archives_round_trip(spark, tmp_path):
    big, other = "<p>é\r\n\r\nWARC/1.1\r\n" * 12, "z" * 100
    pages = [(5, "http://a/x y", big), (3, "http://a/1\r\nX: 1", big), (9, None, big), (1, "u", "small"), (2, "u", "small"),
             (4, "u", None), (6, "u", ""), (7, "u", other), (7, "u", other), (None, "u", big)]
    path = str(tmp_path / "pages")
    spark.createDataFrame([(*p, "k") for p in pages], "page_id long, url string, html string, key string").write.parquet(path)
    got = archive_pages(spark.read.parquet(path), str(tmp_path / "warc"), "2026-01-01T00:00:00Z").collect()
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = {big: 3, other: 7}.get(html, page_id)
        expected.append((str(page_id), len(data), hashlib.sha256(data).hexdigest(), None if first == page_id else str(first)))
    rows = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to and str(r.refers_to)) for r in got]
    rows.remove(("7", 100, hashlib.sha256(other.encode()).hexdigest(), "7"))  # the repeated row revisits the first
    expected.remove(("7", 100, hashlib.sha256(other.encode()).hexdigest(), None))
    assert sorted(map(str, rows)) == sorted(map(str, expected))
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)


def test_documents_across_blocks(spark):
    rng, files, expected = random.Random(1), [], []
    for f in range(4):
        ids = [rng.choice([7, 1, 2, 3, 4, 5]) if rng.random() < 0.5 else 1 for _ in range(rng.randrange(1, 400))]
        files.append((f"f{f}", bytearray(np.array(ids, "<u2").tobytes())))
        start = n = 0
        for i, token in enumerate([*ids, None]):
            if token == 7 or token is None and start < i:
                expected.append((f"f{f}", n, start, i - start, token == 7))
                start, n = i + 1, n + 1
    frame = spark.createDataFrame(files + [("empty", bytearray()), ("null", None)], "file string, content binary")
    for block in (1, 8, 1 << 20):
        assert sorted(map(tuple, document_lengths(frame, 7, block_tokens=block).collect())) == sorted(expected)


def test_spot_signature_pairs_match_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    texts = [None, "", "word", "two words"]
    for _ in range(15):
        base = [word() for _ in range(120)]
        for edits in (0, 0, 1, 3, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = "new"
            texts.append(" ".join(copy))
    sets = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string").withColumn(
        "signatures", spot_signatures(F.col("text")))
    held = {r.id: frozenset(r.signatures) for r in sets.collect()}
    firsts = {s: min(i for i in held if held[i] == s) for s in held.values()}
    expected = {(a, b) for s, a in firsts.items() for t, b in firsts.items() if a < b and len(s & t) / len(s | t) >= 0.8}
    got = similar_pairs(sets.select("id", "signatures")).collect()
    assert len(got) == len(expected) and {(r.id_a, r.id_b) for r in got} == expected and len(expected) > 10
    assert held[0] == held[1]
    assert sets.select(likeness(F.col("signatures"), F.col("signatures")).alias("x")).distinct().collect()[0].x == 1.0
