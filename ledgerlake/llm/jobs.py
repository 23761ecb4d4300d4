"""Corpus jobs of ``(spark, base_dir)`` over the tables under ``base_dir``."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    collocations,
    decontamination,
    filter_audit,
    language_id,
    line_dedup,
    mixing,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    tokenizing,
)
from ledgerlake.llm.shipping import ship_package
from ledgerlake.session import shared_dir
from ledgerlake.sources.tables import table_path

END_OF_DOCUMENT = 2


def read_corpus(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(base_dir, name))


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, the same in every run and for any size of the corpus."""
    return F.crc32(doc_id.cast("string")) % folds


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return simhash.near_duplicates(read_corpus(spark, base_dir), shingle_words=3, max_bits=2)


def token_counts_per_document(spark: SparkSession, base_dir: str, cache_path: str | None = None,
                              tokenizer_path: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens. Name a ``cache_path`` to keep the
    counts for later runs; without one they go to a new folder."""
    return token_counts.count_tokens(
        read_corpus(spark, base_dir), tokenizing.read_tokenizer(tokenizer_path),
        cache_path or new_folder(spark, "token-counts"), limit=1024)


def tokenized_corpus(spark: SparkSession, base_dir: str, path: str | None = None,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids as ORC files under ``path`` (default: a new
    shared folder) and return each document's place in them."""
    return write_and_index(read_corpus(spark, base_dir), path, tokenizer_path)


def write_and_index(docs: DataFrame, path: str | None = None, tokenizer_path: str | None = None) -> DataFrame:
    spark = docs.sparkSession
    path = path or new_folder(spark, "token-ids")
    token_files.write_token_files(docs, path, tokenizing.read_tokenizer(tokenizer_path), END_OF_DOCUMENT)
    return token_files.token_index(spark, path)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes that is as large as the corpus
    and weighs its sources 1, 2, 3, 1, ... by name."""
    return mixing.mix_sources(read_corpus(spark, base_dir))


def lines_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them other documents have
    first, and the SHA-256 of the text without those."""
    cleaned = line_dedup.drop_repeated_lines(read_corpus(spark, base_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def rule_based_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures under the quality rules, and whether it stays."""
    return quality_rules.clean_by_rules(read_corpus(spark, base_dir)).drop("text")


def pseudonymised_documents(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by pseudonyms.

    ``key`` defaults to the setting ``spark.ledgerlake.pseudonymKey``; without one a
    new key is drawn, so that nobody can link the pseudonyms to known values later.
    """
    key = key or spark.conf.get("spark.ledgerlake.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_corpus(spark, base_dir).select("doc_id", "text"), key)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, from models that never saw fold 1 of 3."""
    docs = read_corpus(spark, base_dir)
    shared_dir(spark)
    held_out = fold(F.col("doc_id"), 3) == 1
    models = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def learned_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's learned quality score, from labels outside fold 2 of 4."""
    docs, labels = read_corpus(spark, base_dir), read_corpus(spark, base_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality_classifier.learn_quality(docs, labels.where(~held_out))
    return (quality_classifier.score_quality(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold an item of the ``benchmark`` table, and where."""
    return decontamination.find_benchmark_items(
        read_corpus(spark, base_dir), read_corpus(spark, base_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_corpus(spark, base_dir))


def packed_corpus(spark: SparkSession, base_dir: str, path: str | None = None,
                  tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids under ``path`` (default: a new shared folder) and
    return where each piece of a document lies in sequences of 2,048 tokens, with the
    CRC-32 of its written ids."""
    path = path or new_folder(spark, "packed-ids")
    definition = tokenizing.read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    places = packing.pack_documents(read_corpus(spark, base_dir), definition, path)
    return (places.join(packing.piece_checksums(packing.read_pieces(spark, path)), "piece_id")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove in each order, source by source."""
    return filter_audit.audit_document_filters(read_corpus(spark, base_dir), read_corpus(spark, base_dir, "labels"))
