"""Token ids of whole texts by a word-level BPE vocabulary, with a cache of words."""

from __future__ import annotations

import re
from array import array

import regex
from tokenizers import Tokenizer

#: How the vocabulary cuts a word into units before merging pairs.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Characters beyond Latin letters, and control characters, whose case, composition or
#: white-space rules differ between libraries.
UNUSUAL = re.compile("[\x1c-\x1fɐ-\U0010ffff]")
CACHED_WORDS = 1_000_000
ID_BYTES = 4


class WordTokenizer:
    """Encodes texts to the same ids as the vocabulary's own pipeline.

    That pipeline ignores case and white space and never merges across words, so the
    ids of a text are those of its words in turn.  Each distinct word is encoded once.
    Texts with unusual characters or special tokens go through the pipeline whole.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.model = self.whole.model
        self.special = sorted({t.content[:2] for t in self.whole.get_added_tokens_decoder().values()})
        self.words: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; a null text has none."""
        if not text:
            return b""
        if UNUSUAL.search(text) if not text.isascii() else any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self._pack(self.whole.encode(text, add_special_tokens=False).ids)
        if any(s in text for s in self.special):
            return self._pack(self.whole.encode(text, add_special_tokens=False).ids)
        words = text.lower().split()
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            return b"".join([known.get(w) or self._learn(w) for w in words])

    def _learn(self, word: str) -> bytes:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        units = UNITS.findall(word)
        ids = b"".join([self.words.get(u) or self._unit(u) for u in units])
        self.words[word] = ids
        return ids

    def _unit(self, unit: str) -> bytes:
        if unit.isascii() and unit.isprintable():
            ids = self._pack([t.id for t in self.model.tokenize(unit)])
        else:
            ids = self._pack(self.whole.encode(unit, add_special_tokens=False).ids)
        self.words[unit] = ids
        return ids

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()
