"""Phrase mining against plain counts in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from clickflow.llm import collocations as C


def plain(docs, most, min_count, percent, limit):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, most + 1) for i in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for p, a in able.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        found = []
        for p, a in able.items():
            if p not in covered or 100 * covered[p] < percent * a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((" ".join(p), a, f[p[:k]], f[p[k:]], total[lang], score))
        found.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        rows += [(lang, i + 1, *r) for i, r in enumerate(found[:limit])]
    return sorted(rows)


def made_up_docs(seed, n):
    rng = random.Random(seed)
    pool = ["the", "The", "of", "new", "york", "Été", "été", "a", "b.", "c,", "d\x0b", "\x00x", "日本", "e\t", "f g"]
    fixed = ["once upon a time there", "new york city", "of the"]
    word = lambda: rng.choice(fixed) if rng.random() < 0.3 else rng.choice(pool)
    docs = [(rng.choice(["en", "fr", None, "und"]), " ".join(word() for _ in range(rng.randrange(40)))) for _ in range(n)]
    return docs + [("de", None), ("de", ""), ("en", "new york " * 3000), ("xx", "once"), (None, " . \n")] + docs[:5] * 2


def test_same_as_plain_counts(spark):
    docs = made_up_docs(3, 300)
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int")
    for settings in ((5, 8, 100, 2000), (4, 3, 60, 25)):
        assert sorted(map(tuple, C.collocations(frame, *settings).collect())) == plain(docs, *settings)


def test_partition_sizes_are_counts(monkeypatch):
    monkeypatch.setattr(C, "CHUNK_BYTES", 5000)
    docs = [(lang or "und", (text or "").encode()) for lang, text in made_up_docs(6, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*docs)], names=["lang", "text"])
    expected = Counter()
    for lang, text in docs:
        for piece in re.split(rb"[.,;:!?\n-\r]", text.lower()):
            w = re.findall(rb"[^ \t]+", piece)
            expected[lang, ()] += len(w)
            expected.update((lang, tuple(w[i:i + n])) for n in range(1, 5) for i in range(len(w) - n + 1))
    for small in (2, 48, 10_000):
        monkeypatch.setattr(C, "SMALL", small)
        found, parts = Counter(), 0
        for lang, chunk in C.chunks([batch]):
            parts += 1
            found.update({(lang, tuple(chunk.names[w] for w in p)): n for p, n in chunk.phrases(~np.zeros(1, np.uint64), 4).items()})
        assert +found == +expected and parts > 10


def test_colliding_bits_and_crowded_routes_change_nothing(spark, monkeypatch):
    docs = made_up_docs(4, 100)
    frame = spark.createDataFrame(docs, "lang string, text string")
    rows = lambda bits: Counter(map(tuple, C.phrase_counts(frame, 5, 4, bits).collect()))
    expected = rows(26)
    assert rows(6) == expected
    monkeypatch.setattr(C, "HELD", 1)  # no route fits, so all sums are left to the last step
    monkeypatch.setattr(C, "ROUTE_BITS", 2)
    assert rows(26) == expected
    assert C.collocations(frame.limit(0)).count() == 0
