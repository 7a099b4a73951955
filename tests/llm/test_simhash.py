"""SimHash groups against brute force over all pairs."""

import random
import re

import numpy as np
import xxhash

from clickflow.llm.components import connected_components
from clickflow.llm.simhash import near_duplicates, simhash, spanning_links


def plain_simhash(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_fingerprints():
    for text in ["", " \t\n", "One", "two Words", "É a b C\x0bd\re", " ".join(map(str, range(400)))]:
        assert simhash(text) % 2**64 == plain_simhash(text), text


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "   ", "short", "Short"]
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        for _ in range(15):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    docs = [(i * 7, t, "x") for i, t in enumerate(texts)]
    rows = near_duplicates(spark.createDataFrame(docs + docs[6:9], "id long, text string, bits string")).collect()
    prints = {i: plain_simhash(t or "") for i, t, _ in docs}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = plain_groups(prints, pairs)
    assert len(rows) == len(docs) + 3
    assert {r.id: r.component_id for r in rows} == expected
    assert len({*expected.values()}) < len(docs) - 20


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "id long, text string")).count() == 0


def test_spanning_links_connect_a_dense_group():
    rng = random.Random(2)
    members = np.unique(np.array([sum(1 << rng.randrange(64) for _ in range(3)) % 2**64 for _ in range(3000)], np.uint64))
    links = [(int(a), int(b)) for a, near in spanning_links(members, 3) for b in near]
    assert len(links) < len(members)
    assert all((a ^ b).bit_count() <= 6 for a, b in links)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = plain_groups({n for e in edges for n in e}, edges)
    assert got == {n: c for n, c in expected.items() if n != 5}
