"""Whole-text encoding with a public tokenizer file, fast enough for whole corpora.

The ``tokenizers`` library spends most of its time on words it has met before.
Both kinds of tokenizer used here never merge across a space that starts a
word, so a text can be cut there, each distinct unit encoded once by the
library and its ids looked up afterwards.  The result equals encoding the
whole text in one call.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from operator import attrgetter
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

MAX_UNITS = 1 << 19  # units remembered per worker process; then the memory starts afresh

_split_units = re.compile(r" (?=\S)").split
_has_bare_space = re.compile(r" (?:\s|\Z)").search
_id_of = attrgetter("id")
_word_and_marks = re.compile(r"(\w+?)([!-&(-/:-@\[-`{-~]+)").fullmatch  # all ASCII marks but the apostrophe
_one_line_end = re.compile(r"(\S+)\n(\S+)").fullmatch

# Byte-level vocabularies write a byte as its Latin-1 character where that is visible, else as one from 256 up.
_visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _visible)}


class _UnitIds(dict):
    """Ids (packed little-endian) of each unit of a text, encoded on first use.

    ``lead`` is what stands before every unit: a space, or nothing for units
    that start a line, which ``starts`` holds.
    """

    def __init__(self, tokenizer: Tokenizer, typecode: str, lead: str, starts: _UnitIds | None = None):
        super().__init__()
        self.tokenizer, self.typecode, self.lead = tokenizer, typecode, lead
        self.starts = self if starts is None else starts
        self.merges = tokenizer.model.tokenize
        self.written_lead = lead.translate(BYTE_LETTERS)
        self.lowers = self.library("A") == self.library("a")
        self.line_end = self.library("\n")

    def library(self, text: str) -> bytes:
        return array(self.typecode, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= MAX_UNITS:
            self.clear()
        word = unit.lower() if self.lowers else unit
        if unit.isascii() and word != unit:
            ids = self[word]
        elif word == unit and word.isalpha() and (word.isascii() or is_normalized("NFC", word)):  # one word: the merges alone decide
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array(self.typecode, map(_id_of, self.merges(self.written_lead + letters))).tobytes()
        elif (pieces := _word_and_marks(unit)) and pieces[1].lower().isalpha() and is_normalized("NFC", pieces[1]):  # a word and the marks after it are separate pieces
            ids = self[pieces[1]] + self.starts[pieces[2]]
        elif line := _one_line_end(unit):  # so is a single line end between other characters
            ids = self[line[1]] + self.line_end + self.starts[line[2]]
        else:
            ids = self.library(self.lead + unit)
        self[unit] = ids
        return ids


class TextEncoder:
    """``encode(text)`` gives the ids of a whole text as a numpy array, without special tokens."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.dtype = np.dtype("<u2") if tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        code = "H" if self.dtype.itemsize == 2 else "I"
        self._starts = _UnitIds(tokenizer, code, "")
        spaced = self._starts.library(" a") != self._starts.library("a")
        self._units = _UnitIds(tokenizer, code, " ", self._starts) if spaced else self._starts

    def encode(self, text: str | None, end_id: int | None = None) -> np.ndarray:
        text = text or ""
        head, *rest = _split_units(text) if _has_bare_space(text) else text.split(" ")
        ids = self._starts[head] + b"".join(map(self._units.__getitem__, rest))
        if end_id is not None:
            ids += self.dtype.type(end_id).tobytes()
        return np.frombuffer(ids, self.dtype)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept for the life of the worker process."""
    return TextEncoder(path)
