"""Decontamination, personal data, toxicity and language on small texts made up for the tests."""

import random
import re
import time
from collections import Counter

import numpy as np

from clickflow.llm import pii
from clickflow.llm.common import sample_texts
from clickflow.llm.decontaminate import SHINGLE, ItemIndex, benchmark_matches, shingle_hashes, shingle_weights
from clickflow.llm.language_id import identify, text_model
from clickflow.llm.toxicity import score, train


def words(rng, n):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(n)]


def test_benchmark_items_are_found_at_their_place(spark):
    rng = random.Random(1)
    items = [(i, " ".join(words(rng, rng.randrange(12, 50)))) for i in range(30)]
    edited = items[3][1].split()
    edited[-1] = "changed"  # loses one shingle
    docs = [(1, " ".join([*words(rng, 300), items[0][1].upper(), *words(rng, 50)])), (2, " ".join([*words(rng, 40), *edited])),
            (3, " ".join(words(rng, 400))), (4, None), (5, ""), (6, items[5][1][:len(items[5][1]) // 2]), (7, items[6][1])]
    frame = spark.createDataFrame([(*d, 9) for d in docs + docs[-1:]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items + [(90, "too short"), (91, None), (92, "")], "item_id long, text string")
    for block_bytes in (16_000_000, 2_000):
        found = benchmark_matches(frame, bench, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 3), (7, 6), (7, 6)]
        first = next(r for r in found if r.doc_id == 1)
        assert (first.similarity, first.first_word, first.n_words) == (1.0, 300, len(items[0][1].split()))
    assert benchmark_matches(frame, bench.limit(0)).count() == 0


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    item = words(random.Random(2), 60)
    docs = spark.createDataFrame([(1, " ".join(item[:-1])), (2, " ".join(item[2:])), (3, " ".join(item[:20]))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, " ".join(item[:6] + words(random.Random(3), 80)))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.first_word, r.n_words) for r in benchmark_matches(docs, bench).collect()}
    assert found.keys() == {(1, 5), (2, 5)}
    assert found[1, 5][0] > 0.95 and found[1, 5][1:] == (0, 59) and found[2, 5][1:] == (0, 58)


def test_similar_windows_with_distant_fingerprints_are_found(spark):
    rng = random.Random(4)
    items = [words(rng, 23) for _ in range(6000)]
    edited = [item[:-2] + words(rng, 2) for item in items]  # 17 of 21 shingles in common
    bench = [(i, " ".join(item)) for i, item in enumerate(items)]
    items = spark.createDataFrame(bench, "item_id long, text string")
    index = ItemIndex(bench, shingle_weights(items), 23, 0.8)
    marks = [int(index.window_prints(shingle_hashes(e), np.array([0]), 24 - SHINGLE)[0]) for e in edited]
    far = [i for i, mark in enumerate(marks) if 18 < (int(index.prints[i]) ^ mark).bit_count() <= 23]
    docs = spark.createDataFrame([(i, " ".join(edited[i])) for i in far], "doc_id long, text string")
    found = benchmark_matches(docs, items).collect()
    assert far and sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in far]


def test_similarities_do_not_depend_on_the_blocks(spark):
    """Against a comparison of every item with every window of its length, for items with wording in common."""
    rng = random.Random(6)
    common = words(rng, 12)
    items = [(i, [*common[:rng.randrange(5, 13)], *words(rng, rng.randrange(8, 20))]) for i in range(60)]
    docs = []
    for i, item in items:
        edited = [*item]
        edited[rng.choice([0, 1, 2, -1, -2, -3])] = "changed"
        docs.append((i, [*words(rng, rng.randrange(30)), *edited, *words(rng, rng.randrange(30))]))
    shingles = lambda w: Counter(tuple(w[i:i + SHINGLE]) for i in range(len(w) - SHINGLE + 1))
    held = Counter(s for _, item in items for s in shingles(item))
    weigh = lambda c: sum(n * np.log1p(len(items) / max(held[s], 1)) for s, n in c.items())
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            windows = [text[a:a + len(item)] for a in range(max(1, len(text) - len(item) + 1))]
            best = max(weigh(shingles(w) & shingles(item)) / weigh(shingles(w) | shingles(item)) for w in windows)
            if best >= 0.8:
                expected[doc_id, item_id] = round(best, 9)
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{key} long, text string")
    for block_bytes in (8_000_000, 1_000):
        found = benchmark_matches(frame(docs, "doc_id"), frame(items, "item_id"), block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert 10 < len(expected) < 60


def test_certain_spans_follow_the_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 14 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), "phone": lambda s: 10 <= len(digits(s)) <= 15}
    rng = random.Random(1)
    parts = ["a", "@", "b.c", ".", "1", "4111111111111111", "+1", "255", "7", " ", "-", "(", "é", "12345", ".3", "@x.y"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        expected = sorted(((*m.span(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid[k](m[0])),
                          key=lambda s: (s[0], pii.KINDS.index(s[2])))
        assert pii.certain_spans(text) == expected, text
    for long_text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000):
        pii.certain_spans(long_text)


def test_local_phone_numbers_are_candidates():
    """The numbers are made up for the test."""
    found = lambda text: [text[a:b] for kind, a, b in pii.candidate_spans(text) if kind == "phone"]
    for number in ("(212) 555-0187", "(212)555-0187", "212.555.0187", "030 1234 5678", "0711/1234567", "2125550187"):
        assert found(f"call {number}, or x{number[-4:]}") == [number]
    assert found("room 12, 1234 people, v2125550187, 2125550187x") == []
    start = time.process_time()
    for piece in ("7" * 40 + " ", "7", "12 ", "(12", "12x"):
        found(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_redaction_keeps_columns_and_clean_text(spark):
    rows = [(1, "mail jo.doe@example.org, call (212) 555-0187 now", "x", 0), (2, "nothing here, 2024-05-01", None, 5),
            (3, None, "y", None), (None, 'password="h7Gx92kQpz81"', "z", 1)]
    out = pii.redact(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long"))
    got = {r.doc_id: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "lang", "n_chars"]
    assert got[1].text == "mail [EMAIL], call [PHONE] now"
    assert got[2].text == rows[1][1] and got[3].text == "" and got[None].text == 'password="[SECRET]"'
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_long_credentials_are_redacted_to_their_end(spark):
    rng = random.Random(5)  # the credentials are made up for the test
    make = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_", k=n))
    model = pii.train_candidate_model(spark)
    for value in (make(40), make(257), f"{make(36)}.{make(700)}.{make(43)}", make(5000), f"{make(400)}x4111111111111111x{make(300)}"):
        text = f'login with token="{value}" and go on'
        assert pii.redacted(text, model.spans(text)) == 'login with token="[SECRET]" and go on'
    inner = f"key:{'la' * 300};password={make(30)} end"
    assert pii.redacted(inner, model.spans(inner)) == "key:[SECRET] end"
    start = time.process_time()
    model.spans("key:" * 50_000)
    model.spans("phone (212) 555-0187, " * 20_000)
    assert time.process_time() - start < 30


def test_nested_candidates_are_described_whole():
    """The credentials are made up for the test."""
    rng = random.Random(8)
    parts = ["key:", "password=", "token='", "12", "x", "Ab9", "-", ".", "é", " ", "1999", "(", "/"]
    seen = []

    class Recorder(pii.CandidateModel):
        def probability(self, row):
            seen.append(row)
            return 0.0

    for _ in range(500):
        text = "".join(rng.choices(parts, k=rng.randrange(4, 400)))
        seen.clear()
        found = [*Recorder([], []).judged(text)]
        assert [(kind, start, end) for _, start, end, kind in found] == [*pii.candidate_spans(text)]
        alone = [pii.features(kind, text, start, end) for _, start, end, kind in found]
        assert sorted(seen) == sorted(alone)
        for row, (_, start, end, _) in zip(alone, found):
            span, runs = text[start:end], [len(r) for r in re.findall("[0-9]+", text[start:end])]
            assert row[1:5] == [len(span), sum(runs), sum(map(str.isupper, span)), sum(map(str.islower, span))]
            assert row[11:15] == ([len(runs), runs[0], runs[-1], max(runs)] if runs else [0, 0, 0, 0])


def test_samples_hold_a_share_of_a_frequent_text(spark):
    rows = [(f"text {i}", i % 2) for i in range(6000)] + [("the same", 1)] * 3000
    texts = spark.createDataFrame(rows, "text string, label int")
    sample, n = sample_texts(texts, "label", 900)
    found = sample.collect()
    same = sorted(r.copy for r in found if r.text == "the same")
    assert n == 900 and 299 <= len(same) <= 300 and same == [*range(len(same))] and 500 < len(found) - len(same) < 700
    everything, n = sample_texts(texts, "label", 9000)
    assert n == 9000 and sorted((r.text, r.label) for r in everything.collect()) == sorted(rows)


def test_toxicity_ranks_unseen_texts(spark):
    rng = random.Random(2)
    make = lambda bad: " ".join([*words(rng, 40), *(["vile"] if bad else []), *words(rng, 10)])
    rows = [(make(i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    weights = train(spark.createDataFrame(rows + [("vile", None), (None, 0)], "text string, label int"))
    assert 0 < np.count_nonzero(weights) < 2000
    docs = [(i, make(i % 2 == 0)) for i in range(100)] + [(None, None), (7, "")]
    scored = score(spark.createDataFrame(docs, "doc_id long, text string"), weights).collect()
    assert len(scored) == 102 and all(0 <= r.score <= 1 for r in scored)
    assert min(r.score for r in scored[:100:2]) > max(r.score for r in scored[1:100:2])
    assert not train(spark.createDataFrame([], "text string, label int")).any()


def test_language_evidence(spark):
    rng = random.Random(3)
    letters = {"de": "äßschü ge", "en": "thewing o", "es": "ñciónlo a", "fr": "çeauxé qu"}
    make = lambda lang, n=300: "".join(rng.choices(letters[lang], k=n))
    model = text_model(spark.createDataFrame([(make(l), l.upper() + "-XX") for l in letters for _ in range(30)]
                                             + [(None, "de"), ("x", None)], "text string, lang string"))
    rows = [(i, make(l), None, None, f"{l}.example", "example", 1) for i, l in enumerate([*letters] * 5)]
    rows += [(90, "", None, None, "fr.example", "example", 1), (91, "§§ 12", "de", None, None, None, 1), (92, None, None, None, None, None, 1),
             (93, "жжжюбюбжждлщшщзхъ" * 20, None, None, None, None, 1)]
    frame = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string, domain string, language int")
    got = {r.id: r.language for r in identify(frame, model).collect()}
    assert [got[i] for i in range(20)] == [*letters] * 5
    assert got[90] == "fr"  # no text: the host decides
    assert got[93] == "und" and len(got) == len(rows)
    assert identify(frame.limit(0), model).count() == 0
