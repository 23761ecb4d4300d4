"""Drop lines that another document already has.

A line's key is the line without ASCII white space at its ends and with A-Z in lower
case. A first pass over the texts builds two Bloom filters over the keys' hashes: one
of keys met once, one of keys met in a second document. Only lines that the second
filter suspects are shuffled; grouping them by key confirms which ones several
documents really hold, and which document holds them first. False suspicions cost
a few shuffled hashes and never change the result.

Each task fills filters for its own documents, and filters are merged segment by
segment: a key is suspected if one side suspects it or both sides have met it. The
filters have a fixed size, so what is sent to every executor doesn't grow with the
corpus; a corpus with many more keys than they are made for has more suspects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import utf8_texts
from ledgerlake.session import shared_dir

_SPACE = b" \t\n\x0b\f\r"
#: Bits of one filter (16 MB): ten per key for 13 million keys, and hashes per key.
FILTER_BITS, _HASHES = 1 << 27, 4
_SEGMENT_BYTES = 1 << 16


def _key(line: bytes, min_length: int) -> bytes | None:
    """The line's 128-bit key, or None if it is shorter than ``min_length`` code points."""
    line = line.strip(_SPACE)
    if len(line) < min_length or (len(line) < 4 * min_length and len(line.decode(errors="replace")) < min_length):
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _places(keys: bytes, bits: int) -> np.ndarray:
    """The filter bits of the joined keys, one row for each key."""
    halves = np.frombuffer(keys, "<u8").reshape(-1, 2)
    with np.errstate(over="ignore"):
        return (halves[:, :1] + halves[:, 1:] * np.arange(_HASHES, dtype=np.uint64)) % np.uint64(bits)


def _has(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _add(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def _merge(once: np.ndarray, twice: np.ndarray, more_once: np.ndarray, more_twice: np.ndarray) -> None:
    """Merge the second pair of filters into the first."""
    twice |= more_twice | (once & more_once)
    once |= more_once


def _repeat_filter(texts: DataFrame, min_length: int, bits: int) -> np.ndarray:
    """A Bloom filter of the keys that at least two documents hold."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for text in utf8_texts(batch.column("text")):
                keys = {key for line in text.split(b"\n") if (key := _key(line, min_length))}
                if keys:
                    places = _places(b"".join(keys), bits)
                    _add(twice, places[_has(once, places)])
                    _add(once, places)
        for at in range(0, bits // 8, _SEGMENT_BYTES):
            part = slice(at, at + _SEGMENT_BYTES)
            if once[part].any():
                yield pa.record_batch({"at": [at], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                pair = [np.frombuffer(row[name], np.uint8).copy() for name in ("once", "twice")]
                if row["at"] in merged:
                    _merge(*merged[row["at"]], *pair)
                else:
                    merged[row["at"]] = tuple(pair)
        for at, (once, twice) in merged.items():
            yield pa.record_batch({"at": [at], "once": [once.tobytes()], "twice": [twice.tobytes()]})

    schema = "at long, once binary, twice binary"
    merged = texts.select("text").mapInArrow(fill, schema).repartition("at").mapInArrow(merge, schema)
    repeats = np.zeros(bits // 8, np.uint8)
    for row in merged.select("at", "twice").toLocalIterator():  # segments of one filter of fixed size
        repeats[row["at"]:row["at"] + len(row["twice"])] = np.frombuffer(row["twice"], np.uint8)
    return repeats


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` (before) and
    ``n_dropped`` of every row of ``docs``.

    A key of at least ``min_length`` code points that several documents hold loses all
    its lines except in the document with the smallest ``doc_id``, which keeps all of
    them. A NULL text is one empty line. Rows that share a ``doc_id`` count as one
    document; rows without one keep all their lines. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeats = spark.sparkContext.broadcast(_repeat_filter(texts.where("doc_id is not null"), min_length, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
                keys = list({key for line in text.split(b"\n") if (key := _key(line, min_length))})
                if keys:
                    held = _has(repeats.value, _places(b"".join(keys), filter_bits))
                    found += [key for key, suspected in zip(keys, held, strict=True) if suspected]
                    ids += [doc_id] * int(held.sum())
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(found, pa.binary())})

    held = (texts.where("doc_id is not null").mapInArrow(suspects, "doc_id long, key binary").checkpoint())
    first = (held.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .where("first_id < last_id").select("key", "first_id").checkpoint())
    # Written first, so that Spark can split a key that very many documents hold.
    losses = (held.join(first, "key").where("doc_id <> first_id")
              .groupBy(F.col("doc_id").alias("loser")).agg(F.collect_set("key").alias("lost")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, dropped = [], [], []
            for text, lost in zip(utf8_texts(batch.column("text")), batch.column("lost").to_pylist(), strict=True):
                lines = text.split(b"\n")
                left = lines
                if lost:
                    lost = set(lost)
                    left = [line for line in lines if _key(line, min_length) not in lost]
                kept.append(b"\n".join(left))
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.binary()).cast(pa.string()),
                                   "n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    return (texts.join(losses, texts["doc_id"] == losses["loser"], "left").select("doc_id", "text", "lost")
            .mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long"))
