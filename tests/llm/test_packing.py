"""Packing keeps every token once and comes close to the fewest sequences possible."""

import random
import zlib
from array import array

import numpy as np
import pytest

from clickflow.llm.packing import best_fit, pack_documents
from clickflow.llm.tokens import TokenEncoder, default_vocabulary

TEXTS = [None, "", "a", "one two three", "  odd   spaces \n\n here ", "<|endoftext|> inside", "don't stop's 12,5 é漢字 🙂",
         "\ttab wide　space ", "word " * 900, "same text", "same text"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_vocabulary())


def test_ids_equal_the_tokenizer_library(tokenizer):
    rng = random.Random(5)
    parts = ["the", "Re", "'ll", " ", "  ", "\n", "42", "é", "—", "<|endoftext|>", "x_y", " ", "?!"]
    made = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    encode = TokenEncoder(default_vocabulary()).encode
    for text in [t or "" for t in TEXTS] + made:
        assert encode(text) == array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), repr(text)


def test_every_piece_is_placed_without_gaps(spark, tokenizer):
    docs = [(i if i != 4 else None, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash")]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string, length string"), capacity=64).collect()
    expected = []
    for doc_id, text, _ in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        start = 0
        while start < len(ids):
            size = min(64, len(ids)) if start or len(ids) <= 64 else len(ids) % 64 or 64
            crc = zlib.crc32(np.array(ids[start:start + size], "<u4").tobytes())
            expected.append((str(doc_id), start, size, crc))
            start += size
    assert sorted(expected) == sorted((str(r.doc_id), r.start, r.length, r.ids_crc32) for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_best_fit_is_near_the_lower_bound():
    lengths = np.random.default_rng(1).integers(1, 900, 5000)
    bins, offsets = best_fit(lengths, 2048)
    assert np.bincount(bins, weights=lengths).max() <= 2048
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1
    assert len({*zip(bins, offsets)}) == len(lengths)
