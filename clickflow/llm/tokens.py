"""Fast byte-level BPE encoding with a memo of space-separated pieces."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PIECES = 1_000_000  # bounds the memo's memory; it starts afresh when full


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies spell each byte as one printable character.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class TokenEncoder:
    """Ids of a byte-level BPE vocabulary file, as little-endian unsigned 32-bit values.

    A space between two other characters always starts a new token, so the words
    around such spaces encode independently of their neighbours and their ids can be
    remembered.  Texts with runs of white space or special tokens are encoded whole.
    """

    def __init__(self, vocabulary: str, memo_pieces: int = MEMO_PIECES):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        spelled = _bytes_of_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(spelled[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._irregular = re.compile("|".join([r" \s", r"\s ", "^ ", " $", *map(re.escape, special)])).search
        self._memo: dict[str, bytes] = {}
        self._memo_pieces = memo_pieces

    def _whole(self, text: str) -> bytes:
        return array("I", self._bpe.encode(text, allowed_special="all")).tobytes()

    def encode_plain(self, text: str) -> bytes:
        """Like :meth:`encode`, with the names of special tokens taken as ordinary text."""
        if any(name in text for name in self._bpe.special_tokens_set):
            return array("I", self._bpe.encode_ordinary(text)).tobytes()
        return self.encode(text)

    def encode(self, text: str) -> bytes:
        if self._irregular(text):
            return self._whole(text)
        memo, (first, *words) = self._memo, text.split(" ")
        try:
            return self._whole(first) + b"".join([memo[w] for w in words])
        except KeyError:
            if len(memo) > self._memo_pieces:
                memo.clear()
            for w in words:
                if w not in memo:
                    memo[w] = array("I", self._bpe.encode_ordinary(" " + w)).tobytes()
            return self._whole(first) + b"".join([memo[w] for w in words])


@lru_cache(maxsize=2)
def encoder(vocabulary: str, memo_pieces: int = MEMO_PIECES) -> TokenEncoder:
    """One encoder per worker process and vocabulary."""
    return TokenEncoder(vocabulary, memo_pieces)
