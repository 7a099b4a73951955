"""Shared lines against a plain count in Python."""

import random
from collections import defaultdict

from clickflow.llm.line_runs import LineRuns, drop_shared_lines


def plain(rows, min_chars=20, min_documents=3):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = defaultdict(set)
    for place, (_, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders[key(line)].add(place)
    rank = lambda place: -1 if rows[place][0] is None else rows[place][0]
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or max(map(rank, holders[key(x)])) == own]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def made_up_rows(n, seed):
    rng = random.Random(seed)
    pool = [f"Shared line number {i} of the Wörld" + " ÉTÉ" * (i % 2) for i in range(12)]
    dress = [str, str.lower, lambda x: f" \t{x}\r", lambda x: x.replace("É", "é"), lambda x: x + " "]
    line = lambda: rng.choice(dress)(rng.choice(pool)) if rng.random() < 0.5 else f"own line with number {rng.random()}"
    rows = [(rng.choice([i, i, i, 7]), "\n".join(line() if rng.random() < 0.9 else rng.choice(["", "short"]) for _ in range(rng.randrange(8))))
            for i in range(n)]
    return rows + [(None, pool[0]), (None, None), (n + 5, ""), (n + 6, "\n\n"), (n + 7, "\n".join(pool * 3)), (n + 8, "x" * 50_000), rows[3], rows[3]]


def test_same_as_plain_count(spark):
    for n, seed in ((60, 1), (150, 2)):
        rows = made_up_rows(n, seed)
        docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_lines int")
        found = drop_shared_lines(docs).collect()
        order = lambda r: (r[0] is None, r[0] or 0, *r[1:])
        assert sorted(map(tuple, found), key=order) == sorted(plain(rows), key=order)
        assert sum(r.n_dropped for r in found) > 50


def test_lines_of_one_id_or_of_no_id_all_stay(spark):
    line = "a line of more than twenty characters"
    for ids in ([4, 4, 4], [None, None, None]):
        docs = spark.createDataFrame([(i, line) for i in ids], "doc_id long, text string")
        assert [tuple(r) for r in drop_shared_lines(docs).collect()] == [(i, line, 1, 0) for i in ids]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_by_levels_and_unfinished_ones_are_passed_over(spark, tmp_path):
    index = LineRuns(spark, str(tmp_path / "runs"), 3)
    for batch in range(10):
        rows = [(100 - 2 * batch - i, 100 - 2 * batch - i, h, h) for i in range(2) for h in (1, 1000 + batch)]
        index.add(spark.createDataFrame(rows, "place long, doc_id long, h1 long, h2 long"))
    assert index.spans() == [(0, 8), (9, 9)]
    (tmp_path / "runs" / "0-9").mkdir()
    assert index.spans() == [(0, 8), (9, 9)]
    assert [tuple(r) for r in index.repeated().collect()] == [(1, 1, 100)]
    stored = index.read((9, 9)).collect()
    assert {r.h1 for r in stored} == {1009}  # the frequent line was settled long before
