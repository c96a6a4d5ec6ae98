"""Exact token ids of whole texts, with each distinct word encoded once.

The tokenizers library encodes about one megabyte a second. Its tokenizers never
join two words, so a text's ids are those of its words in a row, and most words
of a corpus recur. Each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np

#: Words that one worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000
_WIDE_GAP = re.compile(r" \s|\s ")
_WORD_START = re.compile(r"(?<=\S)(?= \S)")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_LATIN_WORD = re.compile("[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+")


class _Known(dict):
    """Packed ids (little-endian unsigned 32-bit) by word; unknown words are encoded on first use.

    Closing marks after a letter are tokens of their own, so such a word is put
    together from known parts. Where the tokenizer lowers case, a word of Latin
    letters goes straight to its model: each letter has one normal form.
    """

    def __init__(self, tokenizer, lead: str, lowers: bool):
        super().__init__()
        self._tokenizer, self._lead, self._model = tokenizer, lead, tokenizer.model
        self._letters = _letter_forms(tokenizer) if lowers else {}
        self._marks: dict[str, bytes] = {}
        self._specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(punctuation)
        if any(s in word for s in self._specials):
            ids = encode_whole(self._tokenizer, self._lead + word)
        elif stem != word and stem[-1:].lower().isalpha():  # İ, lowered, ends in an accent
            marks = word[len(stem) :]
            if marks not in self._marks:
                self._marks[marks] = encode_whole(self._tokenizer, marks)
            ids = self[stem] + self._marks[marks]
        elif self._letters and _LATIN_WORD.fullmatch(word):
            ids = _packed([t.id for t in self._model.tokenize(word.translate(self._letters))])
        else:
            ids = encode_whole(self._tokenizer, self._lead + word)
        self[word] = ids
        return ids

    def clear(self) -> None:
        super().clear()
        self._marks.clear()


def _letter_forms(tokenizer) -> dict[int, str]:
    """Each Latin letter as the tokenizer's model sees it, by code point."""
    normal, cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
    return {ord(c): cut(normal(c))[0][0] for c in map(chr, range(256)) if c.isalpha()}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def encode_whole(tokenizer, text: str) -> bytes:
    """The library's ids of a text, packed."""
    return _packed(tokenizer.encode(text, add_special_tokens=False).ids)


def _kind(tokenizer) -> str:
    """How texts may be cut into words without changing a token.

    ``spaced``: a space goes with the word after it, and a lone space between
    two non-white characters always starts a token. ``words``: white space is
    dropped, so words stand alone. ``whole``: nothing is known.
    """
    spec = json.loads(tokenizer.to_str())
    norm, pre = spec["normalizer"], spec["pre_tokenizer"] or {}
    if norm is None and pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
        return "spaced"
    if norm and norm["type"] == "Sequence" and pre.get("type") == "Sequence":
        steps = [x["type"] for x in norm["normalizers"]]
        first = pre["pretokenizers"][0]
        drops = first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"] and r"\s" in str(first["pattern"])
        if drops and steps == ["NFC", "Replace", "Lowercase"] and norm["normalizers"][1]["pattern"] == {"Regex": r"\s+"}:
            return "words"
    return "whole"


class TextEncoder:
    """Encodes texts with one tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kind = _kind(self.tokenizer)
        self._first, self._later = (_Known(self.tokenizer, lead, self.kind == "words") for lead in ("", " "))

    def packed(self, text: str) -> bytes:
        """The ids of a whole text, packed as little-endian unsigned 32-bit integers."""
        if len(self._first) + len(self._later) > REMEMBERED_WORDS:
            self._first.clear()
            self._later.clear()
        if self.kind == "words" and not _SEPARATORS.search(text):
            return b"".join(map(self._first.__getitem__, text.split()))
        if self.kind == "spaced":
            if _WIDE_GAP.search(text):
                first, *later = _WORD_START.split(text)
                later = [w[1:] for w in later]
            else:
                first, *later = text.split(" ")
            return b"".join(chain([self._first[first]], map(self._later.__getitem__, later)))
        return encode_whole(self.tokenizer, text)

    def count(self, text: str) -> int:
        return len(self.packed(text)) // 4


class PieceCounter:
    """Counts the tokens of a SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)

    def count(self, text: str) -> int:
        return len(self._model.encode(text))


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


@lru_cache(maxsize=4)
def counter(path: str) -> TextEncoder | PieceCounter:
    """The worker's token counter for a ``.json`` or ``.model`` file."""
    return PieceCounter(path) if path.endswith(".model") else encoder(path)
