"""Importance resampling against a plain version in Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from clickflow.llm.resample import resample


def plain(docs, target, percent, min_words, most, buckets):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    def features(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + n]).encode()) % buckets for n in range(1, most + 1) for i in range(len(w) - n + 1)]

    s, t = (Counter(b for x in texts for b in features(x)) for texts in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        f = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f)) // len(f) if f else 0
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(f), weight, score, len(words(text)) >= min_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    drawn = [(*r[:4], i + 1) for i, r in enumerate(able[:len(able) * percent // 100])]
    rest = [(*r[:4], None) for r in able[len(drawn):] + [r for r in rows if not r[4]]]
    return Counter(drawn + rest)


def test_same_as_plain_version(spark):
    rng = random.Random(5)
    pool = ["alpha", "Beta", "gamma2", "Éclair", "éclair", "日本語", "d", "x-y", "don't"] + [f"w{i}" for i in range(60)]
    text = lambda: "".join(rng.choice(pool) + rng.choice([" ", ", ", "\n", "..", "\t"]) for _ in range(rng.randrange(2, 60)))
    docs = [(i, text()) for i in range(200)] + [(900, None), (901, ""), (902, " .,"), (None, text() * 9), (903, "long words " * 20_000)]
    docs += docs[:4] * 2 + [(5, docs[6][1])]
    target = [" ".join(rng.choices(pool[:20], k=200)), None, ""]
    frame = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, most, buckets in ((10, 1, 10_000), (50, 3, 97)):
        found = resample(frame, goal, percent=percent, most=most, buckets=buckets).collect()
        assert Counter(map(tuple, found)) == plain(docs, target, percent, 20, most, buckets)
    assert resample(frame.limit(0), goal).count() == 0
    assert {r.weight for r in resample(frame.limit(3), goal.limit(0)).collect()} != {None}
