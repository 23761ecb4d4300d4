"""Pack documents into training sequences of a fixed length, with hardly a gap.

Texts become token ids once; what isn't longer than a sequence stays whole. How many
pieces have each length is a histogram of one number per length, whatever the size of the
corpus, and the packing is planned on it:

1. Patterns of one to three lengths that fill a sequence exactly are enumerated, and their
   repeat counts fitted to the histogram by non-negative least squares.
2. The counts are rounded, as far as there are pieces for them.
3. The pieces left over go, from the longest length down, where the least space remains.

The plan says where the pieces of each length go, in the order of their numbers. Numbers
within a length come from each task's own count and the counts of the tasks before it, so
no token id is shuffled and no length is gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.word_tokenizing import word_encoder
from ledgerlake.session import shared_dir

#: Third lengths of a pattern are multiples of ``length / _GRID``; pairs are all taken.
_GRID = 32
_FIT_STEPS = 400
#: Token ids held before they are handed on; bounds a worker's memory.
_BATCH_BYTES = 8 << 20
PIECES_SCHEMA = "piece_id long, doc_id long, piece int, start long, length int, shard int, number long, ids array<int>"


@dataclass
class Plan:
    """Where pieces go. Row ``i`` takes ``count[i]`` pieces of ``size[i]`` tokens, ``each[i]``
    side by side from ``offset[i]`` on in every sequence from ``first[i]`` on."""

    capacity: int
    n_sequences: int = 0
    size: list[int] = field(default_factory=list)
    count: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    each: list[int] = field(default_factory=list)

    def put(self, size: int, count: int, first: int, offset: int, each: int) -> None:
        for column, value in zip((self.size, self.count, self.first, self.offset, self.each),
                                 (size, count, first, offset, each), strict=True):
            column.append(value)

    def new_sequences(self, count: int) -> int:
        self.n_sequences += count
        return self.n_sequences - count


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Combinations of one to three of the ``lengths`` that fill a sequence, longest first,
    one per row; 0 stands for no piece."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    third = np.arange(0, capacity // 3 + 1, max(1, capacity // _GRID))
    second, third = (grid.ravel() for grid in np.meshgrid(np.arange(capacity // 2 + 1), third))
    first = capacity - second - third
    fits = (first >= second) & (second >= third) & ((second > 0) | (third == 0))
    rows = np.stack([first, second, third], axis=1)[fits]
    return rows[present[rows].all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that together they come closest to the histogram:
    non-negative least squares by accelerated projected gradient steps."""
    used = (patterns > 0).astype(float)

    def cover(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * repeats[:, None]).ravel(), len(histogram))

    def gain(per_length: np.ndarray) -> np.ndarray:
        return (per_length[patterns] * used).sum(axis=1)

    # No row and column of the pattern matrix allow a larger step than these sums.
    step = 1.0 / max(1.0, patterns.shape[1] * cover(np.ones(len(patterns))).max())
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(_FIT_STEPS):
        moved = np.maximum(ahead + step * gain(histogram - cover(ahead)), 0.0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - repeats)
        repeats, pace = moved, next_pace
    return repeats


def plan_packing(histogram: np.ndarray) -> Plan:
    """The packing of ``histogram[size]`` pieces of each size up to its last index."""
    capacity = len(histogram) - 1
    plan, left = Plan(capacity), histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = exact_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        repeats = fit_repeats(patterns, left.astype(float))
        for at in np.argsort(-repeats, kind="stable"):
            sizes, need = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            count = int(min(round(repeats[at]), (left[sizes] // need).min()))
            if count <= 0:
                continue
            first, offset = plan.new_sequences(count), 0
            for size, each in zip(sizes.tolist(), need.tolist(), strict=True):
                plan.put(size, count * each, first, offset, each)
                offset += size * each
            left[sizes] -= need * count
    _best_fit(plan, left)
    return plan


def _best_fit(plan: Plan, left: np.ndarray) -> None:
    """Add the pieces that are ``left``: longest first, each into the fullest sequence that
    has room. Sequences with equal space are handled together."""
    space: dict[int, list[tuple[int, int]]] = {}
    for size in np.flatnonzero(left)[::-1].tolist():
        count = int(left[size])
        while count:
            room = min((free for free, runs in space.items() if free >= size and runs), default=None)
            if room is None:
                room, needed = plan.capacity, -(-count // (plan.capacity // size))
                space.setdefault(room, []).append((plan.new_sequences(needed), needed))
            first, sequences = space[room].pop()
            each = room // size
            filled = min(sequences, count // each)
            if not filled:  # the last pieces of this size fill one sequence in part
                filled, each = 1, count
            plan.put(size, filled * each, first, plan.capacity - room, each)
            space.setdefault(room - each * size, []).append((first, filled))
            if sequences > filled:
                space[room].append((first + filled, sequences - filled))
            count -= filled * each
        space.pop(0, None)


def write_pieces(docs: DataFrame, path: str, definition: str, end_id: int, capacity: int) -> None:
    """Write every document's token ids and ``end_id`` under ``path``, cut after every
    ``capacity`` ids. ``path`` must not exist."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all, shard = word_encoder(definition).encode_all, TaskContext.get().partitionId()
        numbers, row = [0] * (capacity + 1), 0
        rows: list[tuple] = []

        def packed() -> pa.RecordBatch:
            doc_ids, pieces, starts, lengths, number, chunks = zip(*rows, strict=True)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(chunks), "<i4")))
            return pa.record_batch({
                "piece_id": pa.array((shard << 33) + np.arange(row - len(rows), row)), "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int32()), "shard": pa.array([shard] * len(rows), pa.int32()),
                "number": pa.array(number, pa.int64()), "ids": ids})

        for batch in batches:
            held = 0
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_all(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    chunk = ids[at:at + 4 * capacity]
                    length = len(chunk) // 4
                    rows.append((doc_id, piece, at // 4, length, numbers[length], chunk))
                    numbers[length] += 1
                    row += 1
                    held += len(chunk)
                    if held >= _BATCH_BYTES:
                        yield packed()
                        rows, held = [], 0
            if rows:
                yield packed()
                rows = []

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts.mapInArrow(cut, PIECES_SCHEMA).write.mode("errorifexists").parquet(path)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The written pieces with their token ids."""
    return spark.read.schema(PIECES_SCHEMA).parquet(path)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``sequence_id`` and ``offset`` of every written piece, with all that the files say
    about it but its ids."""
    spark = pieces.sparkSession
    shared_dir(spark)
    counts = pieces.groupBy("shard", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    plan = plan_packing(histogram)
    size, count, first, offset, each = (np.array(column, np.int64) for column in (
        plan.size, plan.count, plan.first, plan.offset, plan.each))
    order = np.argsort(size, kind="stable")
    size, count, first, offset, each = (column[order] for column in (size, count, first, offset, each))
    # Pieces of one length are numbered through the plan's rows for it.
    begin = np.cumsum(count) - count
    begins = np.zeros(capacity + 1, np.int64)
    begins[size[::-1]] = begin[::-1]
    shared = spark.sparkContext.broadcast((begins, begin, first, offset, each))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, begin, first, offset, each = shared.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            place = begins[length] + batch.column("place").to_numpy()
            row = np.searchsorted(begin, place, "right") - 1
            within = place - begin[row]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "place"}
            yield pa.record_batch(columns | {
                "sequence_id": pa.array(first[row] + within // each[row]),
                "offset": pa.array(offset[row] + within % each[row] * length)})

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.drop("ids").join(before, ["shard", "length"])
            .select("piece_id", "doc_id", "piece", "start", "length", (F.col("before") + F.col("number")).alias("place"))
            .mapInArrow(place, "piece_id long, doc_id long, piece int, start long, length int, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, definition: str, path: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Write the token ids of ``docs`` under ``path`` and say where each piece of a document
    goes: ``piece_id``, ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``sequence_id`` and ``offset``.

    ``definition`` is a tokenizer's JSON text. Only documents of more than ``capacity`` ids,
    the end id included, are cut. A NULL text counts as empty (only the end id). Rows with a
    NULL or repeated ``doc_id`` are packed one by one; other columns are ignored; no rows
    give no rows.
    """
    write_pieces(docs, path, definition, end_id, capacity)
    return place_pieces(read_pieces(docs.sparkSession, path), capacity)


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of every sequence, ready for training: the written
    ``pieces`` in their ``places``. A sequence has at most as many pieces as tokens."""
    placed = pieces.select("piece_id", "ids").join(places.select("piece_id", "sequence_id", "offset"), "piece_id")
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda part: part["ids"])).alias("ids"))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``piece_id`` and ``ids_crc32``, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            values = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            yield pa.record_batch({"piece_id": batch.column("piece_id"), "ids_crc32": pa.array(
                [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:], strict=False)], pa.int64())})
    return pieces.select("piece_id", "ids").mapInArrow(sums, "piece_id long, ids_crc32 long")
