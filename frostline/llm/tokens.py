"""Encode whole texts with a stored tokenizer, each distinct word once.

The word tokenizer splits a text at white space before anything else, so the
ids of a text are the ids of its words in a row.  A worker keeps the ids of
the words it has seen, which saves most of the library's work.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words of these characters are encoded as runs of letters and runs of signs.
# An apostrophe or a digit makes other splits, so such words go to the library whole.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_SIGNS = r"!-&(-/:-@\[-`{-~"
_RUNS = re.compile(f"[{_LETTERS}]+|[{_SIGNS}]+")
_PLAIN = re.compile(f"[{_LETTERS}{_SIGNS}]+")
# About 200 bytes each.  A word that was forgotten is put together again from its runs.
MAX_WORDS = 400_000
MAX_RUNS = 1_000_000


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, equal to the library's ``encode``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        # How the model spells each letter's bytes.
        self.spelling = str.maketrans({c: "".join(part for part, _ in split(c)) for c in _LETTERS})
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _encode_run(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            tokens = self.model.tokenize(run.translate(self.spelling))
            ids = self.runs[run] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        return ids

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        lower = text.lower()
        if "<|" not in text and _PLAIN.fullmatch(lower):
            return b"".join(map(self._encode_run, _RUNS.findall(lower)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(self.runs) > MAX_RUNS:
            self.runs.clear()
        known = self.words
        words = text.encode("utf-8").split()
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and vocabulary file."""
    return WordEncoder(path)
