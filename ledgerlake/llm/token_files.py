"""Token ids as ORC files in document order.

ORC packs the ids with integer run-length encoding, splits files into stripes that
tasks read in parallel, and keeps row indexes and Bloom filters on ``doc_id``, so a
reader looking for some documents skips the stripes without them. Each row also
holds where its ids start within its shard (one file of the ordered set); with the
shards' totals this gives every document's place in the whole token stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tokenizing import encoder, release_encoders

FILE_SCHEMA = "shard int, doc_id long, shard_start long, n_tokens long, ids array<int>"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Texts encoded before their ids are handed on; bounds a worker's memory.
_BATCH_BYTES = 8 << 20


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text of ``docs``, add ``end_id``, and write the ids under ``path``.

    Rows are ordered by ``doc_id`` over all files, NULL first; rows with the same
    ``doc_id`` are ordered by text. A NULL text counts as empty (only the end id).
    Other columns are ignored. ``path`` must not exist.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, shard, start = encoder(definition).encode, TaskContext.get().partitionId(), 0

        def packed(doc_ids: list, chunks: list[bytes]) -> pa.RecordBatch:
            nonlocal start
            lengths = np.array([len(chunk) // 4 for chunk in chunks], np.int64)
            ends = np.cumsum(lengths)
            ids = pa.array(np.frombuffer(b"".join(chunks), "<i4"))
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            batch = pa.record_batch({
                "shard": pa.array(np.full(len(chunks), shard, np.int32)), "doc_id": pa.array(doc_ids, pa.int64()),
                "shard_start": pa.array(start + ends - lengths), "n_tokens": pa.array(lengths),
                "ids": pa.ListArray.from_arrays(offsets, ids)})
            start += int(ends[-1])
            return batch

        for batch in batches:
            doc_ids, chunks, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                chunks.append(encode_text(text.as_py()) + end)
                held += len(chunks[-1])
                if held >= _BATCH_BYTES:
                    yield packed(doc_ids, chunks)
                    doc_ids, chunks, held = [], [], 0
            if chunks:
                yield packed(doc_ids, chunks)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA)
     .write.options(**_ORC_OPTIONS).mode("errorifexists").orc(path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_encoders()  # Spark reuses the workers that wrote the files
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        values = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:], strict=False)]
        yield pa.record_batch({name: batch.column(name) for name in ("shard", "doc_id", "shard_start", "n_tokens")}
                              | {"ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows: shard, doc_id, shard_start, n_tokens, ids."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The written rows of a few documents. Stripes and groups of rows without them are
    skipped by their smallest and largest ids and their Bloom filters."""
    return read_token_files(spark, path).where(F.col("doc_id").isin(doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole stream: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens``, and ``ids_crc32`` over the ids read."""
    rows = read_token_files(spark, path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    shards = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_offset")))
    checked = rows.mapInArrow(_checksums, "shard int, doc_id long, shard_start long, n_tokens long, ids_crc32 long")
    return (checked.join(shards, "shard")
            .select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"),
                    "n_tokens", "ids_crc32"))
