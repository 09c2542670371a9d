"""Byte-level BPE ids from a tokenizer file, with a table of distinct words per worker."""

from __future__ import annotations

import json
import re
from array import array
from functools import cache

import numpy as np

#: How a text is split before merging, as this family of tokenizers does.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE_CHARS = 50_000
LONG_SPACE = re.compile(rf"(?:(?![\x1c-\x1f])\s){{{LONG_SPACE_CHARS},}}")
#: A worker's table is emptied when it holds this many words.
TABLE_WORDS = 400_000
#: Longer words are encoded each time and not kept, so that the table's memory is bounded.
KEPT_CHARS = 64


def byte_of_char() -> dict[str, int]:
    """Tokenizer files write each byte as one visible character: itself, or one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers; None where a word's ids depend on its neighbours."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = [*special]
        of_char = byte_of_char()
        ranks = {bytes(of_char[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.coder = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def split(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.coder.encode(text, allowed_special="all")
        return self.coder.encode_ordinary(text)

    def whole(self, text: str) -> bytes:
        """The ids of any text. White space too long for the splitter's stack is a token run of its own, but for its last character."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) > LONG_SPACE_CHARS else ():
            end = run.end() - (run.end() < len(text))
            ids += self.split(text[at : run.start()]) + self.coder._encode_single_piece(text[run.start() : end])
            at = end
        return array("I", ids + self.split(text[at:])).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        bare = word[1:] if word[:1] == " " else word
        ids = None if not bare or bare[0].isspace() or bare[-1].isspace() else self.whole(word)
        if len(word) <= KEPT_CHARS:
            if len(self) >= TABLE_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. Single spaces between other characters always start a new token."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        ids = [self[first], *[self[f" {w}"] for w in rest]]
        return self.whole(text) if None in ids else b"".join(ids)

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of text that each id stands for."""
        if not hasattr(self, "sizes"):
            self.sizes = np.array([len(self.coder.decode_single_token_bytes(i)) for i in range(self.coder.n_vocab)])
        return self.sizes[ids]


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's table, kept for its later tasks."""
    return WordIds(tokenizer_file)
