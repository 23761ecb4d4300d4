"""The receipt landing folder: ``<root>/<ledger_id>/<expense id>/<file name>``.

The folder is read with Spark's ``binaryFile`` source (path, modificationTime,
length, content). Supported files end in .pdf, .png, .jpg or .jpeg in any case;
per expense the newest supported file wins, ties going to the smallest path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators.changes import KEY, existing_keys

# File extension (lower case) -> MIME type stored with the attachment.
MIME_TYPES = {"pdf": "application/pdf", "png": "image/png", "jpg": "image/jpeg", "jpeg": "image/jpeg"}
_PATH_TAIL = r"([^/]*)/([^/]*)/([^/]*)$"


def read_receipt_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as one row of the binaryFile schema.

    Spark's binaryFile source does not list zero-byte files; a listing that
    includes them (as a table in the same schema) can be passed to the jobs
    instead of this reader."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(root).select("path", "modificationTime", "length", "content"))


def mime_for(extension: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv])
    return F.try_element_at(mapping, extension)


def describe_files(files: DataFrame) -> DataFrame:
    """Add ledger_id, id, file_name, extension, mime and ``supported``."""
    ext = F.lower(F.regexp_extract(F.col("file_name"), r"\.([^.]*)$", 1))
    return (files
            .withColumn("ledger_id", F.regexp_extract("path", _PATH_TAIL, 1).try_cast("bigint"))
            .withColumn("id", F.regexp_extract("path", _PATH_TAIL, 2))
            .withColumn("file_name", F.regexp_extract("path", _PATH_TAIL, 3))
            .withColumn("extension", F.when(F.col("file_name").contains("."), ext))
            .withColumn("mime", mime_for(F.col("extension")))
            .withColumn("supported", F.col("mime").isNotNull()))


def newest_supported(described: DataFrame) -> DataFrame:
    """Per (ledger_id, id) the newest supported file's ``path``, name and type; ties go to
    the smallest path."""
    newest = F.min(F.struct(F.negative(F.unix_micros("modificationTime")).alias("neg"), "path", "file_name", "mime"))
    return (described.where(F.col("supported")).groupBy("ledger_id", "id").agg(newest.alias("_w"))
            .select("ledger_id", "id", "_w.path", F.col("_w.file_name").alias("attachment_name"),
                    F.col("_w.mime").alias("attachment_type")))


def attach_receipts(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """The ledger with each expense's newest supported receipt attached; other rows and
    files without an expense change nothing.

    Winners are found without file contents. Only then are the winners' bytes fetched by
    path: the narrow side of each join is kept in memory, a part at a time, while rows with
    bytes stream past it, so no sort or aggregation carries a file.
    """
    winners = newest_supported(describe_files(files.drop("content", "length")))
    matched = ledger.drop(*S.ATTACHMENT_COLUMNS).join(winners, KEY)
    replaced = (files.select("path", F.col("content").alias("attachment_data"))
                .join(matched.hint("shuffle_hash"), "path"))
    others = ledger.join(winners.select(*KEY).hint("shuffle_hash"), KEY, "left_anti")
    return others.select(*S.EXPENSE_COLUMNS).union(replaced.select(*S.EXPENSE_COLUMNS))


def receipt_outcomes(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: ``no_expense``, ``unsupported``, ``superseded`` or ``attached``.
    File contents are never read."""
    described = describe_files(files.select("path", "modificationTime"))
    keys = existing_keys(ledger, described.where(F.col("ledger_id").isNotNull())).withColumn(
        "_exists", F.lit(True))
    winners = newest_supported(described).select(*KEY, F.col("path").alias("_winner"))
    tagged = (described.join(keys, ["ledger_id", "id"], "left")
              .join(winners, ["ledger_id", "id"], "left"))
    outcome = (F.when(F.col("_exists").isNull(), F.lit("no_expense"))
               .when(~F.col("supported"), F.lit("unsupported"))
               .when(F.col("path") != F.col("_winner"), F.lit("superseded"))
               .otherwise(F.lit("attached")))
    return tagged.select("path", "ledger_id", "id", outcome.alias("outcome"))
