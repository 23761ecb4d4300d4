"""Exact token ids from tokenizers that never join characters across white space.

Such a tokenizer drops white space and merges within words only, so a text can be cut at
spaces and line feeds and each word encoded by itself. Words repeat: every Python worker
keeps the ids of the ones it has met of late, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept by one worker (about 200 bytes each) twice over, and the longest one kept.
_KEPT_WORDS, _KEPT_LENGTH = 250_000, 48
#: Characters of text whose words are looked up together; bounds a worker's memory.
_BLOCK_LENGTH = 2 << 20
#: Lower-case Latin and Cyrillic letters, then ASCII punctuation; either may be missing.
_PLAIN = re.compile(r"([a-zß-öø-ɏа-џ]*)([!-/:-@\[-`{-~]*)")
#: Marks that may stand alone, and one of them after something that it forms a piece with.
_MARKS, _JOINED = ",.;:!?", re.compile(r"[,.;:!?](?<=[^\w\s].|_.)")
_encoders: dict[str, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder, built once and used by all of its tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _byte_characters() -> str:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


def _parted(line: str) -> str:
    """The line with a space before each mark, unless some mark is part of a longer piece."""
    if not _JOINED.search(line):
        for mark in _MARKS:
            line = line.replace(mark, " " + mark)
    return line


class WordEncoder(dict):
    """``encode`` gives a text's ids, without special tokens, as little-endian unsigned
    32-bit integers. The dictionary holds the ids of words; ones not used for long go."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._bytes = self._tokenizer.model, _byte_characters()
        parts = json.loads(definition)
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        pattern = steps[0].get("pattern", {}).get("Regex", "")
        self._added = added = [token["content"] for token in parts.get("added_tokens", [])]
        normal = [step.get("type") for step in (parts.get("normalizer") or {}).get("normalizers", [])]
        #: Words may be encoded alone, and plain ones straight by the merges.
        self._by_word = (steps[0].get("invert", False) and r"[^\s\p{L}\p{N}]+" in pattern and r"[\p{L}]+" in pattern
                         and [step.get("type") for step in steps] == ["Split", "ByteLevel"]
                         and not steps[1].get("add_prefix_space") and normal == ["NFC", "Replace", "Lowercase"]
                         and not any(re.search(r"\s", text) or _PLAIN.fullmatch(text) for text in added))

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, written: str) -> bytes:
        if not written.isascii():
            written = written.encode().decode("latin-1").translate(self._bytes)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            plain = _PLAIN.fullmatch(word.lower())
            if not plain:
                ids = self._whole(word)
            elif plain[1] and plain[2]:
                return self[plain[1]] + self[plain[2]]
            else:
                ids = self._merged(plain[0]) if plain[0] else b""
        if len(word) <= _KEPT_LENGTH:
            if len(self) >= _KEPT_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def _spaced(self, text: str) -> str:
        """The text with one space between any two words that may be encoded alone."""
        lower = text.lower()
        if "\u03a3" in text or any(token in lower for token in self._added):
            return text.replace("\n", " ")
        # The tokenizer would do the same, and fewer different words are left.
        return " ".join(map(_parted, lower.split("\n")))

    def encode(self, text: str) -> bytes:
        if not self._by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, self._spaced(text).split(" ")))

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        words = pc.split_pattern(pa.array(map(self._spaced, texts), pa.string()), " ")
        coded = words.values.dictionary_encode()
        known = list(map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)))
        ids, size = np.frombuffer(b"".join(known), "<u4"), np.array([len(own) // 4 for own in known])
        word = coded.indices.to_numpy()
        ends = np.cumsum(size[word])
        # An id's place among the known ones: where its word begins there, and how far it is into the word.
        shift = (np.cumsum(size) - size)[word] - (ends - size[word])
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, size[word])]
        for start, end in pairwise(np.concatenate([[0], ends])[words.offsets.to_numpy()].tolist()):
            yield ids[start:end].tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` of each text, looking up each different word of neighbouring texts once."""
        block, held = [], 0
        for text in texts:
            if not self._by_word or len(text) > _BLOCK_LENGTH:
                yield from self._encode_block(block) if block else ()
                block, held = [], 0
                yield self.encode(text)
                continue
            block.append(text)
            held += len(text)
            if held >= _BLOCK_LENGTH:
                yield from self._encode_block(block)
                block, held = [], 0
        if block:
            yield from self._encode_block(block)
