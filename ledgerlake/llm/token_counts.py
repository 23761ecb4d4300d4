"""Token counts of texts, with a cache keyed by content and tokenizer digests.

Each text is identified by the SHA-256 of its content, each tokenizer by the
SHA-256 of its definition. Counts already stored under both are joined; of the
rest each distinct text is encoded once and its count appended to the cache, so a
corpus that grows or repeats itself is only encoded where it is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tokenizing import encoder, tokenizer_digest
from ledgerlake.session import shared_dir

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"


def _stored_counts(spark: SparkSession, cache_path: str, tokenizer: str) -> DataFrame:
    """One count per content digest; two runs at once may have stored the same one."""
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    return (stored.where(F.col("tokenizer_digest") == tokenizer)
            .groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens")))


def count_tokens(docs: DataFrame, definition: str, cache_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of every row of ``docs``; appends new counts under ``cache_path``.

    ``definition`` is a tokenizer's JSON text. A NULL text counts as empty (no
    tokens); rows with a NULL or repeated ``doc_id`` each keep their own row; other
    columns are ignored; no rows give no rows. The path must be shared by all
    executors.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    tokenizer = tokenizer_digest(definition)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content_digest", F.unhex(F.sha2("text", 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(definition).encode
        for batch in batches:
            counts = [len(encode_text(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.record_batch({"content_digest": batch.column("content_digest"),
                                   "n_tokens": pa.array(counts, pa.int64())})

    # Copies meet in each task before the shuffle, so a much repeated text is sent
    # once per task.
    distinct = texts.select("content_digest", "text").dropDuplicates(["content_digest"])
    misses = distinct.join(_stored_counts(spark, cache_path, tokenizer), "content_digest", "left_anti")
    (misses.mapInArrow(encode, "content_digest binary, n_tokens long")
     .select("content_digest", F.lit(tokenizer).alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache_path))

    sizes = texts.select("doc_id", "content_digest", F.octet_length("text").cast("long").alias("n_bytes"))
    # Written first, so that Spark can split the digest of a much repeated text.
    counts = _stored_counts(spark, cache_path, tokenizer).checkpoint()
    return (sizes.join(counts, "content_digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
