"""From raw documents to token files: one corpus, five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that it leaves,
with the columns of ``docs``; the last one returns where each document's token ids are.
``run`` writes every stage's result to a shared folder and reads it again for the next
stage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, jobs, language_id, mixing, simhash
from ledgerlake.llm.shipping import ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without text and those in none of the corpus's languages."""
    ship_package(spark)
    jobs.shared_dir(spark)
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at two bits or fewer."""
    ship_package(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, jobs.read_corpus(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources says, so some repeat and some go."""
    return mixing.take_mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write all token ids in document order; repeats follow each other."""
    ship_package(spark)
    return jobs.write_and_index(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = jobs.read_corpus(spark, base_dir)
    for name, stage in STAGES:
        path = jobs.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
