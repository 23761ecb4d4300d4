"""Exact token ids at speed, from a tokenizer file of the ``tokenizers`` library.

Byte-level BPE splits a text with a fixed pattern before it merges, and that
pattern always starts a new piece at a single space between two visible
characters. A text can therefore be cut there, the pieces encoded one by one, and
the ids joined, with the same result as encoding it whole. Words repeat, so each
Python worker keeps the ids of the pieces it has met. A word with nothing but letters
and marks after it goes straight to the merges, since its pieces are known.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Pieces kept by one worker (about 200 bytes each) twice over, and the longest one kept.
_KEPT_PIECES, _KEPT_LENGTH = 300_000, 64
_encoders: dict[str, TextEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition; jobs send it along, so executors need no file."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def tokenizer_digest(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder, built once and used by all of its tasks."""
    key = tokenizer_digest(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def release_encoders() -> None:
    """Free this worker's encoders with all the pieces they keep. A later text builds them anew."""
    _encoders.clear()


def _byte_characters() -> str:
    """The visible character that byte-level BPE writes for each byte: printable ones
    stand for themselves, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


_BYTE_CHARACTERS = _byte_characters()
_SPACE, _LINE_FEED = _BYTE_CHARACTERS[0x20], _BYTE_CHARACTERS[0x0A]
#: Letters, then ASCII punctuation; either may be missing. Only Latin and Cyrillic
#: letters, which all versions of Unicode agree on.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*)([!-/:-@\[-`{-~]*)")


class _Pieces(dict):
    """Ids by piece. A key is the piece without the space before it; one that
    starts a line keeps its line feed. Pieces that haven't been used for long go."""

    def __init__(self, tokenizer):
        super().__init__()
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._marks: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, written: str) -> bytes:
        """Ids of what the split pattern leaves in one piece, written in byte characters."""
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def _after_word(self, marks: str) -> bytes:
        """Ids of the marks after a word, which are a piece of their own."""
        if marks not in self._marks:
            if len(self._marks) >= _KEPT_PIECES or len(marks) > _KEPT_LENGTH:
                return self._merged(marks)
            self._marks[marks] = self._merged(marks)
        return self._marks[marks]

    def _encoded(self, piece: str) -> bytes:
        starts_line = piece[:1] == "\n"
        plain = _PLAIN.fullmatch(piece, int(starts_line))
        if not plain or len(piece) == starts_line:
            return self.whole(piece if starts_line else " " + piece)
        letters, marks = plain.groups()
        if letters and marks:
            return self["\n" + letters if starts_line else letters] + self._after_word(marks)
        written = letters or marks
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return self._after_word(_LINE_FEED) + self._merged(written) if starts_line else self._merged(_SPACE + written)

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece) or self._encoded(piece)
        if len(piece) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_PIECES:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """``encode`` gives a text's ids, without special tokens, as little-endian
    unsigned 32-bit integers."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self._cuttable = (parts.get("normalizer") is None and split.get("type") == "ByteLevel"
                          and split.get("use_regex", True) and not split.get("add_prefix_space")
                          and not any(" " in t["content"] or "\n" in t["content"] or t["lstrip"] or t["rstrip"]
                                      or _PLAIN.fullmatch(t["content"]) for t in parts.get("added_tokens", [])))
        self._pieces = _Pieces(self._tokenizer)

    def encode(self, text: str) -> bytes:
        if not self._cuttable:
            return self._pieces.whole(text)
        if text and " ".join(text.split()) == text.replace("\n", " "):
            # Only single spaces and line feeds: a line feed is a piece of its own.
            first, *rest = text.replace("\n", " \n").split(" ")
            return self._pieces["\n" + first][4:] + b"".join(map(self._pieces.__getitem__, rest))
        first, *rest = _CUT.split(text)
        return self._pieces.whole(first) + b"".join([self._pieces[piece[1:]] for piece in rest])
