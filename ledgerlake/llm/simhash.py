"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of the 64 bits of its shingles' hashes, set if
most shingles set it. Documents link when their fingerprints differ in a few bits.

Candidates come from an inverted index over byte positions. If at most ``d`` bits
differ, at most ``d`` of the eight bytes do, so two linked fingerprints share at
least ``8 - d`` bytes in place. A posting list of one byte value would hold a 256th
of all fingerprints, so the index is keyed by several positions at once: the bytes
form ``d + 2`` groups, and two linked fingerprints agree on at least two of them.
Pairs that meet in a list are kept if they share enough bytes, then if they differ
in few enough bits.

A list with many different fingerprints (a large family of near copies) isn't
paired. Its fingerprints meet at the points around them instead: two of them
differ in at most two bits exactly when some point lies within one bit of both,
and every fingerprint around a point is linked to the smallest one there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bytewords import lower_words, utf8_texts
from ledgerlake.llm.components import connected_components
from ledgerlake.session import shared_dir

SEED = 42
_BYTES, _BITS = 8, 64
#: Different fingerprints in a posting list from which on they meet at points.
_CROWDED = 64
#: Hashes expanded to bits at once.
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included. Fewer words than a
    shingle has make one shingle; no words give zero."""
    words = lower_words(text)
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), "<u8", count)
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, count, _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, _BYTES)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row; a
    NULL text has no words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in utf8_texts(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints, pa.int64())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return texts.mapInArrow(compute, "doc_id long, print long")


def _position_groups(max_bits: int) -> list[int]:
    """Bit masks of the byte groups: ``max_bits + 2`` runs of bytes, sizes as equal as possible."""
    bounds = np.linspace(0, _BYTES, max_bits + 3).round().astype(int)
    return [sum(0xFF << (8 * byte) for byte in range(a, b)) for a, b in zip(bounds, bounds[1:], strict=False)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _shared_bytes(a: str, b: str) -> Column:
    """How many of the eight bytes are equal in place."""
    different = F.col(a).bitwiseXOR(F.col(b))
    return sum((F.when(different.bitwiseAND(F.lit(_signed(0xFF << (8 * byte)))) == 0, 1).otherwise(0)
                for byte in range(_BYTES)), F.lit(0))


def similar_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints of column ``print``, such
    that fingerprints are connected through links of at most ``max_bits`` differing
    bits (0 to 2) exactly when they are in the whole graph of such links."""
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [_signed(x | y) for x, y in combinations(_position_groups(max_bits), 2)]
    entries = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(mask)) for mask in masks])).alias("positions", "value"))
    lists = entries.groupBy("positions", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = entries.join(lists, ["positions", "value"]).checkpoint()

    left = shared.where(F.col("n") <= _CROWDED).select("positions", "value", F.col("print").alias("a"))
    right = left.withColumnRenamed("a", "b")
    paired = (left.join(right, ["positions", "value"]).where("a < b")
              .where(_shared_bytes("a", "b") >= _BYTES - max_bits)
              .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))

    if not max_bits:
        return paired

    crowded = shared.where(F.col("n") > _CROWDED).select("print").distinct()
    print_, flips = F.col("print"), [_signed(1 << bit) for bit in range(_BITS)]
    if max_bits == 2:    # points within one bit
        values = [(-1, print_), *((-1, print_.bitwiseXOR(F.lit(flip))) for flip in flips)]
    else:                # the fingerprint without one of its bits
        values = [(bit, print_.bitwiseAND(F.lit(~flip))) for bit, flip in enumerate(flips)]
    points = F.array(*[F.struct(F.lit(bit).alias("bit"), value.alias("value")) for bit, value in values])
    around = crowded.select("print", F.explode(points).alias("point"))
    least = around.groupBy("point").agg(F.min("print").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    starred = around.join(least, "point").where("print <> b").select(F.col("print").alias("a"), "b")
    return paired.union(starred)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group near copies: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable through links of at most
    ``max_bits`` differing bits, for every row of ``docs``.

    Texts without words (NULL or empty) have fingerprint zero and link like others.
    A NULL ``doc_id`` gets a row but never names a component (its component is NULL
    if no other document is in it). Other columns are ignored; no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(similar_prints(distinct, max_bits))
    rooted = (distinct.join(roots, distinct["print"] == roots["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(components, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the
    smallest ``doc_id``; all columns stay.

    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` can't be
    told apart by it: they stay, once for each different text.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    kept = docs.join(others, docs["doc_id"] == others["_copy"], "left_anti")
    without_id = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_no_id", without_id).dropDuplicates(["doc_id", "_no_id"]).drop("_no_id")
