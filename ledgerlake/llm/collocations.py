"""Phrases whose words belong together, found in corpora of any size.

Counting every run of one to four words would mostly store runs that are rare. A first pass
therefore only summarises: runs are hashed and dealt to parts, and each part keeps a
Misra-Gries summary. It has more counters than the part's occurrences divided by the wanted
frequency, so every run that frequent keeps a counter. The summaries are merged from those of
blocks of text: counts add up, and if there are too many counters, all are lowered until
enough reach zero.

A second pass counts exactly, and only runs that some summary kept. Which ones those are is a
bit array of bounded size; where it is crowded, more runs are counted than needed, and the
exact counts sort them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import utf8_texts
from ledgerlake.session import shared_dir

MAX_WORDS = 4
#: Text per part of the first pass, the most parts there are, and words handled at once.
_PART_BYTES, _MOST_PARTS, _BLOCK_WORDS = 16 << 20, 1 << 16, 1 << 20
#: Bits for each kept run, and in all (32 MB).
_BITS_PER_RUN, _MOST_BITS = 16, 1 << 28
#: Marks and line ends part a text; what is left between spaces and tabs are words.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PREPARED = bytes(ord(".") if byte in _BREAKS else byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))


class _Numbers(dict):
    """A number from 1 on for each word of one language in a block, in order of appearance."""

    def __init__(self, language: str, words: list[tuple[str, bytes]]):
        super().__init__({b".": 0})
        self._language, self._words = language, words

    def __missing__(self, word: bytes) -> int:
        self._words.append((self._language, word))
        self[word] = len(self._words)
        return len(self._words)


class Block:
    """Some texts as one row of word numbers, with 0 wherever a piece of text ends."""

    def __init__(self):
        self.words: list[tuple[str, bytes]] = []
        self._known: dict[str, _Numbers] = {}
        self._rows = [np.zeros(1, np.int32)]
        self.size = 0

    def add(self, language: str, words: list[bytes]) -> None:
        if language not in self._known:
            self._known[language] = _Numbers(language, self.words)
        self._rows += [np.fromiter(map(self._known[language].__getitem__, words), np.int32, len(words)), self._rows[0]]
        self.size += len(words)

    def finish(self) -> Block:
        self.numbers = np.concatenate(self._rows).astype(np.int64)
        seeds = {language: xxhash.xxh64_intdigest(language.encode()) for language in self._known}
        self._rows = self._known = None
        self._hashes = np.fromiter((xxhash.xxh64_intdigest(word, seeds[language]) for language, word in self.words),
                                   np.uint64, len(self.words))
        self._hashes = np.concatenate([np.zeros(1, np.uint64), self._hashes])
        return self

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where runs of one, two, ... words start, and their hashes."""
        single = self._hashes[self.numbers]
        starts, hashes = np.flatnonzero(self.numbers), None
        with np.errstate(over="ignore"):
            for size in range(1, MAX_WORDS + 1):
                if size > 1:
                    inside = self.numbers[starts + size - 1] > 0
                    starts, hashes = starts[inside], hashes[inside]
                hashes = single[starts] if hashes is None else hashes * np.uint64(0x9E3779B97F4A7C15) + single[starts + size - 1]
                mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
                yield starts, mixed ^ mixed >> np.uint64(32)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    block = Block()
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), utf8_texts(batch.column("text")), strict=True):
            for at in _cuts(text):
                block.add(language, text[at].translate(_PREPARED).replace(b".", b" . ").split())
                if block.size >= _BLOCK_WORDS:
                    yield block.finish()
                    block = Block()
    if block.size:
        yield block.finish()


def _cuts(text: bytes) -> Iterator[slice]:
    """A text in slices of some megabytes that end at a line feed, where no run goes on."""
    start = 0
    while start < len(text):
        end = text.find(b"\n", start + (4 << 20)) + 1 or len(text)
        yield slice(start, end)
        start = end


def _places(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each hash, and the 32 bits that tell hashes of one part apart."""
    return (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def merge_summaries(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge Misra-Gries summaries given one after another: keys, counts, and by how much
    counts were lowered so that at most ``capacity`` are left."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lowered = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    left = counts > lowered
    return keys[left], counts[left] - lowered, lowered


def _frequent_runs(texts: DataFrame, parts: int, least: int) -> DataFrame:
    """``part`` and ``keys`` of the runs that may occur ``least`` times: all that do, and a few more."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            hashes, counts = np.unique(np.concatenate([found for _, found in block.runs()]), return_counts=True)
            part, keys = _places(hashes, parts)
            bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(bounds))
            for some in np.array_split(filled, 1 + len(filled) // 4096):
                cut = [slice(bounds[at], bounds[at + 1]) for at in some]
                mass = [int(counts[own].sum()) for own in cut]
                yield pa.record_batch({
                    "part": pa.array(np.repeat(some, 2).astype(np.int32)), "mass": pa.array([x for m in mass for x in (m, 0)], pa.int64()),
                    "keys": pa.array([x for own in cut for x in (None, keys[own].tobytes())], pa.binary()),
                    "counts": pa.array([x for own in cut for x in (None, counts[own].astype("<u4").tobytes())], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a part come together, those with its mass first.
        part, mass, lowered, keys, counts, waiting = None, 0, 0, [], [], 0

        def merged(last: bool) -> None:
            nonlocal keys, counts, lowered, waiting
            own, number, less = merge_summaries(np.concatenate(keys), np.concatenate(counts), mass // least + 1)
            lowered += less
            if last:
                own = own[number + lowered >= least]
            keys, counts, waiting = [own], [number], 0

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if keys:
                        merged(last=True)
                        yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": [keys[0].tobytes()]})
                    part, mass, lowered, keys, counts, waiting = row["part"], 0, 0, [], [], 0
                mass += row["mass"]
                if row["keys"] is not None:
                    keys.append(np.frombuffer(row["keys"], "<u4"))
                    counts.append(np.frombuffer(row["counts"], "<u4").astype(np.int64))
                    waiting += len(keys[-1])
                    if waiting > max(1 << 20, mass // least):
                        merged(last=False)
        if keys:
            merged(last=True)
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": [keys[0].tobytes()]})

    return (texts.mapInArrow(summarise, "part int, mass long, keys binary, counts binary")
            .repartition(parts, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
            .mapInArrow(merge, "part int, keys binary"))


def _bit_array(kept: DataFrame, parts: int) -> tuple[np.ndarray, int]:
    """A bit for each kept run, as bytes, and the number of bits of each part."""
    runs = kept.agg(F.sum(F.octet_length("keys") / 4)).first()[0] or 0
    slots = int(min(max(64, _BITS_PER_RUN * runs / parts), _MOST_BITS / parts)) // 8 * 8

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bits = np.zeros(slots, bool)
                bits[np.frombuffer(row["keys"], "<u4").astype(np.uint64) * np.uint64(slots) >> np.uint64(32)] = True
                yield pa.record_batch({"part": pa.array([row["part"]], pa.int32()), "bits": [np.packbits(bits).tobytes()]})

    marked = np.zeros((parts, slots // 8), np.uint8)
    for row in kept.mapInArrow(mark, "part int, bits binary").toLocalIterator():  # of bounded size in all
        marked[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return marked.ravel(), slots


def _totals(block: Block) -> pa.RecordBatch:
    """How many words each language has in a block."""
    per_word = np.bincount(block.numbers, minlength=len(block.words) + 1)[1:]
    totals: dict[str, int] = {}
    for (language, _), n in zip(block.words, per_word.tolist(), strict=True):
        totals[language] = totals.get(language, 0) + n
    return pa.record_batch({"lang": pa.array(list(totals), pa.string()), "phrase": pa.array([""] * len(totals), pa.string()),
                            "words": pa.array([0] * len(totals), pa.int32()), "n": pa.array(list(totals.values()), pa.int64())})


def count_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n``: every phrase of one to four words that a
    language has ``least`` times, and one row without words for all words of the language.
    See :func:`mine_collocations` for what a phrase is."""
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(_MOST_PARTS, 1 + size // _PART_BYTES)
    marked, slots = _bit_array(_frequent_runs(texts, parts, least).checkpoint(), parts)
    shared = spark.sparkContext.broadcast(marked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            numbers, shorter = block.numbers, None
            yield _totals(block)
            for words, (starts, hashes) in enumerate(block.runs(), 1):
                part, keys = _places(hashes, parts)
                at = part * np.uint64(slots) + (keys.astype(np.uint64) * np.uint64(slots) >> np.uint64(32))
                starts = starts[(shared.value[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)]
                # A run is told apart by the number of the run without its last word, and
                # that word; it can't be frequent unless the shorter run is.
                if words == 1:
                    pairs = numbers[starts]
                else:
                    starts = starts[shorter[starts] >= 0]
                    pairs = shorter[starts] << 32 | numbers[starts + words - 1]
                _, first, own, counts = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                shorter = np.full(len(numbers), -1, np.int64)
                shorter[starts] = own
                for some in np.array_split(np.arange(len(first)), 1 + len(first) // 100_000):
                    runs = [numbers[at:at + words] - 1 for at in starts[first[some]].tolist()]
                    yield pa.record_batch({
                        "lang": pa.array([block.words[run[0]][0] for run in runs], pa.string()),
                        "phrase": pa.array([b" ".join([block.words[word][1] for word in run]) for run in runs], pa.binary()).cast(pa.string()),
                        "words": pa.array([words] * len(runs), pa.int32()), "n": pa.array(counts[some], pa.int64())})

    return (texts.mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def _strongest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of the lowest-scoring cut of each phrase into two."""
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = phrases.select("*", cut).select(
        "*", F.expr("substring_index(phrase, ' ', cut)").alias("head"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("tail"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Products may pass 64 bits, so they are decimals.
    score = F.expr("cast(cast(2000000 as decimal(19,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0)) as bigint)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
            .groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.score", "lowest.l", "lowest.r"))


def _within_longer(phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``longest``: the count of the most frequent longer phrase around each phrase."""
    words, size = F.split("phrase", " "), F.col("size")
    return (phrases.where("words > 2")
            .select("lang", "a", words.alias("own"), "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
            .select("lang", "a", "own", "size", F.explode(F.sequence(F.lit(1), F.col("words") - size + 1)).alias("at"))
            .groupBy("lang", F.array_join(F.slice("own", F.col("at"), size), " ").alias("phrase"))
            .agg(F.max("a").alias("longest")))


def mine_collocations(docs: DataFrame, least: int = 30, most: int = 2000, share: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang``, ``rank``, ``phrase``, its count
    ``a``, the counts ``l`` and ``r`` of its two parts, the language's words ``n``, and ``score``.

    Words are lower-cased (A-Z) and end at spaces and tabs; a phrase is two to four words that
    follow each other within a piece of text, which ends at ``.,;:!?`` or a line's end. It must
    occur ``least`` times. The score is 2,000,000 times its count over that of its parts, rounded
    down, for the cut into two parts that gives the lowest. Phrases go that are part of a longer
    one with ``share`` percent of their count.

    A NULL language is ``und``; NULL and empty texts have no words. Rows count one by one, also
    repeated ones, and their ``doc_id`` doesn't matter. Other columns are ignored; no rows give
    no rows.
    """
    counts = count_phrases(docs, least).checkpoint()
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    totals = counts.where("words = 0").select("lang", "n")
    scored = _strongest_cut(phrases, counts.where("words > 0")).join(_within_longer(phrases), ["lang", "phrase"], "left")
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.where(~F.coalesce(100 * F.col("longest") >= share * F.col("a"), F.lit(False)))
            .withColumn("rank", F.row_number().over(place).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
