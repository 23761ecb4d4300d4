"""Receipts stored once per content, with references in the ledger.

Which contents there are is worked out from digests alone; the bytes are fetched once for
each content that the archive lacks, and are never sorted or aggregated.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schema as S

_ARCHIVE = "digest string, content binary"


def _digest(content: str):
    return F.sha2(content, 256)


def _holders(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Every stored content with who holds it: an expense's id or a file's path."""
    stored = ledger.select(F.lit("expense").alias("kind"), F.concat_ws("/", "ledger_id", "id").alias("holder"),
                           F.col("attachment_data").alias("content"))
    return stored.union(files.select(F.lit("file"), "path", "content")).where("content is not null")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``digest`` and ``content`` of all archived receipts."""
    try:
        return spark.read.schema(_ARCHIVE).parquet(f"{root}/contents")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _ARCHIVE)


def archive_receipts(ledger: DataFrame, files: DataFrame, root: str) -> tuple[DataFrame, str]:
    """Add the receipts of ``ledger`` and ``files`` to the archive under ``root``, and write
    the ledger with digests instead of bytes.

    Returns one row per distinct content (``digest``, ``bytes``, the numbers of ``expenses``
    and ``files`` that hold it, ``content``), and the folder of the written ledger. A rerun
    stores no content twice. One job at a time may write to an archive.
    """
    spark = ledger.sparkSession
    holders = _holders(ledger, files)
    held = (holders.select(_digest("content").alias("digest"), "kind", "holder", F.length("content").alias("bytes"))
            .groupBy("digest").agg(
                F.max("bytes").cast("bigint").alias("bytes"), F.count_if(F.col("kind") == "expense").alias("expenses"),
                F.count_if(F.col("kind") == "file").alias("files"), F.min(F.struct("kind", "holder")).alias("first")))
    missing = (held.join(read_archive(spark, root).select("digest"), "digest", "left_anti")
               .select("digest", "first.kind", "first.holder"))
    # The narrow side is kept in memory, a part at a time, while the bytes stream past it.
    (holders.join(missing.hint("shuffle_hash"), ["kind", "holder"]).select("digest", "content")
     .write.mode("append").parquet(f"{root}/contents"))
    path = f"{root}/ledger-{uuid.uuid4().hex}"
    ledger.withColumn("attachment_data", _digest("attachment_data")).write.parquet(path)
    report = read_archive(spark, root).join(held.hint("shuffle_hash"), "digest")
    return report.select("digest", "bytes", "expenses", "files", "content"), path


def restore_receipts(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The ledger written at ``path`` with its receipts put back from the archive."""
    written = spark.read.parquet(path)
    contents = read_archive(spark, root).withColumnRenamed("digest", "attachment_data")
    return (written.join(contents, "attachment_data", "left").drop("attachment_data")
            .withColumnRenamed("content", "attachment_data").select(*S.EXPENSE_COLUMNS))
