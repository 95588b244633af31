"""Token ids of whole texts, with each distinct word encoded once per worker.

Byte-level BPE tokenizers of the GPT-2 family first split a text with a pattern whose
pieces never run from a visible character into white space. A text may therefore be cut
before any white space that follows a visible character and its parts encoded apart; the
ids are the same as for the whole text. A corpus repeats most of its words, so a worker
keeps the ids of the words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
from array import array
from string import punctuation

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core

from tokenizers import Tokenizer  # noqa: E402

SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)  # Unicode white space, as the tokenizer's pattern understands it
PARTS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+").findall
MAX_CACHED = 350_000  # words a worker remembers, and as many older ones: up to 140 MB
MAX_WORD = 60  # characters; longer words are encoded each time


def _byte_alphabet() -> dict[int, str]:
    """The character that stands for each unprintable byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class _UnsafeCut(Exception):
    """White space on both sides of a cut: the text has to be split with the full rule."""


class _Words(dict):
    """Ids, as uint32 bytes, of text parts that all start with `blank`; keys leave it out."""

    def __init__(self, tokenizer: Tokenizer, blank: str, plain: _Words | None = None):
        super().__init__()
        self.tokenizer, self.model, self.blank = tokenizer, tokenizer.model, blank
        self.plain = self if plain is None else plain
        self.alphabet = _byte_alphabet()
        self.first = blank.translate(self.alphabet)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if self.blank and (not word or word[-1] in SPACES):
            raise _UnsafeCut
        if word in self.older:
            ids = self.older[word]
        elif word.isalpha():  # one piece of the split pattern: straight to the vocabulary
            if word.isascii():
                piece = self.first + word
            else:
                piece = self.first + word.encode().decode("latin-1").translate(self.alphabet)
            ids = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        elif (core := word.rstrip(punctuation)) != word and core.isalpha():
            ids = self[core] + self.plain[word[len(core) :]]
        else:
            left, line_end, right = word.partition("\n")
            if left and right and left[-1] not in SPACES and right[0] not in SPACES:
                return self[left] + self.plain[line_end] + b"".join(map(self.plain.__getitem__, PARTS(right)))
            ids = array("I", self.tokenizer.encode(self.blank + word, add_special_tokens=False).ids).tobytes()
        if len(word) <= MAX_WORD:
            if len(self) >= MAX_CACHED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer given as its JSON definition."""

    def __init__(self, definition: str, plain_specials: bool = False):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = plain_specials
        plain = _Words(tokenizer, "")
        self._part, self._word = plain.__getitem__, _Words(tokenizer, " ", plain).__getitem__

    def __call__(self, text: str) -> bytes:
        """The ids of `text` as uint32 bytes in this machine's (little-endian) order."""
        first, blank, rest = text.partition(" ")
        if blank and not (first and first[-1] in SPACES):
            try:
                words = b"".join(map(self._word, rest.split(" ")))
                return b"".join(map(self._part, PARTS(first))) + words
            except _UnsafeCut:
                pass
        return b"".join(map(self._part, PARTS(text)))


_encoders: dict[tuple, Encoder] = {}


def encoder(definition: str, plain_specials: bool = False) -> Encoder:
    """This worker's encoder for a tokenizer definition; its remembered words are kept.

    With `plain_specials` the names of special tokens in a text are ordinary text.
    """
    key = (hash(definition), plain_specials)
    if key not in _encoders:
        _encoders[key] = Encoder(definition, plain_specials)
    return _encoders[key]


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's JSON; by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
