"""Texts of an Arrow batch as UTF-8 bytes, and their words.

A word is a run of bytes other than the six ASCII white-space characters, which is
what ``bytes.split()`` yields; other Unicode spaces belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def utf8_texts(column: pa.Array) -> Iterator[bytes]:
    """Each text of a string column as bytes, one at a time; NULL counts as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def lower_words(text: bytes) -> list[bytes]:
    """The words with A-Z in lower case; other letters stay as they are."""
    return text.lower().split()
