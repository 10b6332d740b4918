"""How a word vocabulary file (``tokenizers`` JSON, BPE with word ends) cuts a text into pieces.

Pieces are what byte-pair merges never cross: runs of letters, single digits, runs of other signs and English
contractions, after NFC and lower-casing. White space is dropped.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import regex
from tokenizers import Tokenizer

# letters come first because most pieces are words; only contractions and other signs can begin alike
ASCII_PIECE = re.compile(r"[a-z]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\x09-\x0D\x20a-z0-9]+")
LATIN_PIECE = regex.compile(r"\p{L}+|\p{N}|'(?:[stmd]|re|ve|ll)|[^\s\p{L}\p{N}]+")
#: Beyond these, Unicode versions differ in letters, cases and marks, so the library itself cuts the text.
BEYOND_LATIN = re.compile("[^\0-\u024F]")
VOCABULARY = "word_bpe_49k.json"
#: Chunks and pieces that a worker remembers at once, and the length up to which it does so: under 60 MB for each kind.
REMEMBERED, REMEMBERED_CHARS = 300_000, 40


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def read_vocabulary(path: str) -> bytes:
    """The file's content; a vocabulary has a fixed size of a few MB, so tasks may get it by broadcast."""
    with open(path, "rb") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The letter by which vocabulary files write each byte: printable ones as they are, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


class Remembered(dict):
    """A bounded memory of what ``make`` gives for short strings."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        out = self.make(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = out
        return out


class TextCoder:
    """Token ids of whole texts; subclasses encode single pieces.

    Pieces never cross a blank, so a text is put together from the packed ids of the chunks between its blanks,
    most of which are met again and again. Special tokens inside a text are pieces of their own.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # without its words, the vocabulary still tells how to normalise and cut a text
        rules = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalise, self.cut = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        self.pieces, self.chunks = Remembered(self._piece), Remembered(self._chunk)

    def forget(self) -> None:
        """Drop what was remembered of earlier texts; it is worked out again when needed."""
        self.pieces.clear()
        self.chunks.clear()

    def piece_ids(self, word: str) -> Iterable[int]:
        """The ids of one piece, which is written in the letters of the vocabulary."""
        raise NotImplementedError

    def _piece(self, piece: str) -> bytes:
        plain = piece.isascii() and piece.isprintable()
        return self._word(piece if plain else "".join(map(self.letters.__getitem__, piece.encode())))

    def _word(self, word: str) -> bytes:
        return array("i", self.piece_ids(word)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            if chunk.isalpha():  # a single piece
                return self._piece(chunk)
            return b"".join(map(self.pieces.__getitem__, ASCII_PIECE.findall(chunk)))
        if BEYOND_LATIN.search(chunk):
            return b"".join(self._word(word) for word, _ in self.cut(self.normalise(chunk)))
        return b"".join(map(self.pieces.__getitem__, LATIN_PIECE.findall(chunk)))

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for a null."""
        out: list[bytes] = []
        for k, part in enumerate(self.at_special.split(text or "")):
            if k % 2:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            if part.isascii() or not BEYOND_LATIN.search(part):
                chunks = part.lower().replace("\n", " ").split(" ")
            else:  # letters and marks are composed before they become small
                chunks = [c if BEYOND_LATIN.search(c) else c.lower() for c in part.replace("\n", " ").split(" ")]
            out += map(self.chunks.__getitem__, chunks)
        return np.frombuffer(b"".join(out), np.int32)
