"""Removal of repeated byte strings against a plain search for every 200-byte window."""

import random
from collections import Counter

import pyarrow as pa

from clickflow.llm import repeats
from clickflow.llm.repeats import LENGTH, remove_repeats, repeated_starts


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return rows


def corpus(seed):
    rng = random.Random(seed)
    make = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = [make(n) for n in (190, 199, 200, 201, 230, 600)]
    texts = [None, "", "short", "x" * 199, "x" * 200, "y" * 201, "ab" * 400, "é" * 100, make(3000)]
    for _ in range(40):
        texts.append("".join(make(rng.randrange(150)) + rng.choice(shared) for _ in range(rng.randrange(1, 4))))
    copy = list(texts[8])
    copy[1500] = "#"
    return texts + ["".join(copy), texts[-1], texts[-1]]


def test_same_as_plain_search(spark, tmp_path):
    texts = corpus(500)
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int").write.parquet(path)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark.read.parquet(path)).collect()}
    expected = plain(texts)
    assert [rows[i] for i in range(len(texts))] == expected
    assert sum(r[1] for r in expected) > 10_000


def common_passage(n):
    rng = random.Random(11)
    make = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage, ends = make(700), [make(90) for _ in range(4)]
    return [make(250) + rng.choice(ends)[rng.randrange(90):] + passage[rng.randrange(3):] + rng.choice(ends)[:rng.randrange(90)] + make(250)
            for _ in range(n)]


def test_frequent_passage_same_as_plain_search(spark, monkeypatch):
    for together in (1, 20):
        monkeypatch.setattr(repeats, "TOGETHER", together, raising=False)
        texts = common_passage(150)
        rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                for r in remove_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
        assert [rows[i] for i in range(len(texts))] == plain(texts)


def test_surroundings_of_a_frequent_passage_are_merged_in_small_groups(spark, monkeypatch):
    def sizes(batches):
        found = Counter(a for b in batches for a in b.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([-1] * len(found), pa.int64()), pa.array(found.values(), pa.int64()),
                                          pa.array([0] * len(found), pa.int64())], names=["place", "first", "last"])

    monkeypatch.setattr(repeats, "TOGETHER", 20, raising=False)
    monkeypatch.setattr(repeats, "merge_surroundings", sizes)
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(common_passage(150))], "place long, text binary")
    groups = [r.first for r in repeats.repeated_spans(docs).where("place = -1").collect()]
    assert groups and max(groups) <= 20


def test_repeated_starts():
    rng = random.Random(4)
    base = bytes(rng.choices(b"abc", k=300))
    texts = [base, b"zz" + base[:250], base[20:] + b"q", bytes(220)]
    seen = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    expected = [[i for i in range(len(t) - LENGTH + 1) if seen[t[i:i + LENGTH]] > 1] for t in texts]
    assert [list(s) for s in repeated_starts(texts)] == expected


def test_long_texts_are_searched_in_chunks(monkeypatch):
    text = bytes(random.Random(9).choices(b"abcdef", k=5000))
    anchor_of = lambda: {i: at for at, low, high in repeats.anchors(text) for i in range(low, high + 1)}
    whole = anchor_of()
    monkeypatch.setattr(repeats, "CHUNK", 700)
    assert anchor_of() == whole and len(whole) == 5000 - LENGTH + 1


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
