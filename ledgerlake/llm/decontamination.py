"""Find benchmark items inside documents.

Each item is compared with all windows of a document that have as many words as the
item. Windows get a SimHash fingerprint from their five-word shingles, and an index over
the eight bytes of the items' fingerprints gives every item within the search radius:
if two fingerprints differ in at most 23 bits, some byte differs in at most two. Those
candidates are verified by the exact similarity of their shingles, each counted as
often as it occurs.

A document with fewer words than an item is one window by itself. It is compared with
every longer item that it could be similar to, without fingerprints: an item is a
candidate if enough of its shingles occur in the document.

Windows that can't reach the similarity are passed over first: a similar window holds
most of an item's shingles, so it must have that many shingles that occur in the
benchmark at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import utf8_texts

SHINGLE_WORDS = 5
_NEAR_BYTE_BITS = 2
RADIUS = 8 * (_NEAR_BYTE_BITS + 1) - 1
#: Items, and bytes of their texts, that are compared with the documents in one pass.
_BLOCK_ITEMS, _BLOCK_BYTES = 5000, 8 << 20
#: Windows of a text compared at once: so many pairs with items, within so many shingles.
_BLOCK_PAIRS, _BLOCK_SHINGLES = 1 << 20, 1 << 15
_PUNCTUATION = b".,;:!?\"'()[]{}#*$%&|<>~_"
_SCHEMA = "doc_id long, item_id long, start_word long, n_words long, similarity double"


def _words(text: bytes) -> list[bytes]:
    """Words in lower case, without punctuation and symbols."""
    return text.decode(errors="replace").lower().encode().translate(None, _PUNCTUATION).split()


def _shingle_hashes(numbers: np.ndarray) -> np.ndarray:
    """A hash for each run of five word numbers."""
    hashes = np.zeros(len(numbers) - SHINGLE_WORDS + 1, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(SHINGLE_WORDS):
            hashes = (hashes + numbers[at:at + len(hashes)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
    return hashes


def _window_prints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of ``size`` shingles from each start on."""
    first, last = starts[0], starts[-1] + size
    bits = np.unpackbits(hashes[first:last].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[starts - first + size] - sums[starts - first]
    return np.packbits(ones * 2 > size, axis=1, bitorder="little").view("<u8")[:, 0]


def _in_blocks(starts: np.ndarray, items: int) -> Iterator[np.ndarray]:
    """Window starts in blocks that take a bounded amount of memory to compare."""
    for near in np.split(starts, np.flatnonzero(np.diff(starts // _BLOCK_SHINGLES)) + 1):
        step = max(1, _BLOCK_PAIRS // items)
        yield from (near[at:at + step] for at in range(0, len(near), step))


def _similarity(a: Counter, b: Counter) -> float:
    shared = sum((a & b).values())
    return shared / (a.total() + b.total() - shared)


def _shingles(numbers: np.ndarray) -> Counter:
    return Counter(numbers[at:at + SHINGLE_WORDS].tobytes() for at in range(len(numbers) - SHINGLE_WORDS + 1))


class ItemIndex:
    """Benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, bytes]], min_similarity: float):
        self.min_similarity = min_similarity
        self.numbers: dict[bytes, int] = {}
        by_size, by_hashes, hashes = defaultdict(list), defaultdict(list), [np.zeros(0, np.uint64)]
        for item_id, text in items:
            numbers = np.array([self.numbers.setdefault(word, len(self.numbers) + 1) for word in _words(text)], np.int32)
            if len(numbers) >= SHINGLE_WORDS:
                hashes.append(_shingle_hashes(numbers))
                mark = _window_prints(hashes[-1], np.zeros(1, np.int64), len(hashes[-1]))[0]
                by_size[len(hashes[-1])].append((item_id, _shingles(numbers), mark))
                by_hashes[len(hashes[-1])].append(hashes[-1])
        self.hashes = np.unique(np.concatenate(hashes))
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= _NEAR_BYTE_BITS
        self.sizes = []
        for size, group in sorted(by_size.items()):
            marks = np.array([mark for _, _, mark in group], np.uint64)
            # near_items[byte][value]: the items whose byte differs from the value in two bits at most
            near_items = np.stack([near[:, own] for own in marks.view(np.uint8).reshape(-1, 8).T])
            places = np.stack([np.searchsorted(self.hashes, own) for own in by_hashes[size]]).astype(np.int32)
            self.sizes.append((size, group, marks, near_items, places))

    def _needed(self, size: int, other_size: int) -> int:
        """Shingles that two windows of these sizes share if they are similar enough."""
        return int(np.ceil((size + other_size) * self.min_similarity / (1 + self.min_similarity) - 1e-9))

    def _in_longer_items(self, numbers: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, float]]:
        """The items longer than a text that are similar to all of it. ``known`` has the
        place in ``self.hashes`` of each shingle of the text that is there."""
        own_size = len(numbers) - SHINGLE_WORDS + 1
        if len(known) < self._needed(own_size, own_size + 1):
            return
        able = [(group, places, needed) for size, group, _, _, places in self.sizes
                if size > own_size and (needed := self._needed(own_size, size)) <= len(known)]
        if not able:
            return
        own, held = _shingles(numbers), np.zeros(len(self.hashes), bool)
        held[known] = True
        for group, places, needed in able:
            for item in np.flatnonzero(held[places].sum(axis=1) >= needed):
                item_id, shingles, _ = group[item]
                yield item_id, _similarity(own, shingles)

    def find(self, text: bytes) -> dict[int, tuple[float, int, int]]:
        """The best window for each item that the text holds: similarity, first word, words."""
        words = _words(text)
        if len(words) < SHINGLE_WORDS or not self.sizes:
            return {}
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        hashes = _shingle_hashes(numbers)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        is_known = self.hashes[at] == hashes
        met = np.concatenate([[0], np.cumsum(is_known)])
        found: dict[int, tuple[float, int, int]] = {}
        for size, group, marks, near_items, _ in self.sizes:
            if size > len(hashes) or met[-1] < self._needed(size, size):
                continue
            starts = np.flatnonzero(met[size:] - met[:-size] >= self._needed(size, size))
            for some in _in_blocks(starts, len(group)):
                prints = _window_prints(hashes, some, size)
                own_bytes = prints.view(np.uint8).reshape(-1, 8)
                candidates = np.zeros((len(some), len(group)), bool)
                for byte in range(8):
                    candidates |= near_items[byte][own_bytes[:, byte]]
                candidates &= np.bitwise_count(prints[:, None] ^ marks) <= RADIUS
                for window, item in np.argwhere(candidates):
                    start, (item_id, shingles, _) = int(some[window]), group[item]
                    similarity = _similarity(_shingles(numbers[start:start + size + SHINGLE_WORDS - 1]), shingles)
                    if similarity >= self.min_similarity and similarity > found.get(item_id, (0.0,))[0]:
                        found[item_id] = (similarity, start, size + SHINGLE_WORDS - 1)
        for item_id, similarity in self._in_longer_items(numbers, at[is_known]):
            if similarity >= self.min_similarity and similarity > found.get(item_id, (0.0,))[0]:
                found[item_id] = (similarity, 0, len(words))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    block, held = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item_id, text.encode()))
        held += len(text)
        if len(block) >= _BLOCK_ITEMS or held >= _BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Which documents hold which items: ``doc_id``, ``item_id``, ``start_word``,
    ``n_words`` and ``similarity`` of the most similar window.

    ``benchmark`` has ``item_id`` and ``text`` and is gone through in blocks, each in one
    pass over ``docs``. Items under five words have no shingle and match nothing, as do
    NULL texts on either side. Rows that share a ``doc_id`` or an ``item_id`` count as
    one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matches(block: list[tuple[int, bytes]]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, min_similarity))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, item_id, start, words, similarity)
                        for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True)
                        for item_id, (similarity, start, words) in index.value.find(text).items()]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                names = ("doc_id", "item_id", "start_word", "n_words")
                yield pa.record_batch({name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=False)}
                                      | {"similarity": pa.array(columns[4], pa.float64())})
        return texts.mapInArrow(search, _SCHEMA)

    found = [matches(block) for block in _blocks(benchmark)]
    if not found:
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("before"), "n_words")).alias("best")
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.n_words", "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay.

    Texts are judged row by row in the one pass that reads them, so ``doc_id`` may be NULL
    or repeated, and nothing is shuffled.
    """
    indexes = [docs.sparkSession.sparkContext.broadcast(ItemIndex(block, min_similarity)) for block in _blocks(benchmark)]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not any(index.value.find(text) for index in indexes)
                                         for text in utf8_texts(batch.column("text"))], pa.bool_()))
    return docs.mapInArrow(clean, docs.schema) if indexes else docs
