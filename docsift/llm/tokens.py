"""Token ids of whole texts with a lower-casing word-end BPE vocabulary.

A text's ids are the ids of its white-space-separated words, one after the
other, so each worker encodes a word once and remembers its ids as bytes.
Encoding is then mostly a lookup for each word.
"""

from __future__ import annotations

import re
import struct

#: Words, and word parts, whose ids a worker remembers; the common ones come first.
REMEMBERED_WORDS = 250_000

#: Bytes that byte-level BPE writes as another character, from 256 upwards in this order.
_MOVED = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(_MOVED)}

#: Latin letters, then any ASCII punctuation but apostrophes, which may begin a contraction.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Python splits words at these control characters too; the vocabulary's pattern doesn't.
_CONTROLS = re.compile("[\x1c-\x1f]")


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def part(self, piece: str) -> bytes:
        """The ids of one run of lower-case letters or of punctuation."""
        value = self.parts.get(piece)
        if value is None:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARS)
            value = _packed([t.id for t in self.pieces(spelled)])
            if len(self.parts) < REMEMBERED_WORDS:
                self.parts[piece] = value
        return value

    def __missing__(self, word: str) -> bytes:
        simple = _SIMPLE(word)
        if simple:
            letters, marks = simple.groups()
            value = self.part(letters.lower()) + self.part(marks) if marks else self.part(letters.lower())
        else:
            value = self.whole(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; null counts as empty."""
        if not text:
            return b""
        if _CONTROLS.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))
