"""Ledger versions on plain files.

Each version is written complete to a fresh folder, ``<root>/v<version>-<attempt>``,
partitioned by year and month of ``date``. Only then is a one-line commit record
added under ``<root>/_commits``. Readers follow the newest commit record, so they
never see a half-written version, and the previous version stays readable while
the next one is written. A version number has one commit record: of two writers that
write the same version at once, the second fails and loses nothing of the first. A job that stops before its commit record simply writes
the same version again under a new attempt folder; nothing is overwritten or
deleted, so an emptied month has no rows in the new version even though an older
version still holds some.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schema as S
from ledgerlake.functions import attachment_state

COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
])
LEDGER_VERSION = T.StructType(
    S.EXPENSE_FIELDS + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


#: What a version also says about each receipt, so that reports needn't read its bytes.
ATTACHMENTS = "id string, ledger_id bigint, attachment_state string, attachment_bytes bigint"
#: Lets a search for one id or name skip the files without it.
_SEARCHED = {f"parquet.bloom.filter.enabled#{column}": "true" for column in ("id", "name")}


class AlreadyCommitted(RuntimeError):
    """Another writer has committed under this name."""


def commit_record(spark: SparkSession, folder: str, name: str, record: dict) -> None:
    """Add ``record`` as a JSON line under ``folder``, visible complete or not at all.

    It is written under a hidden name and then renamed, which fails if there is a
    record called ``name``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    draft, final = path(f"{folder}/.{name}-{uuid.uuid4().hex}"), path(f"{folder}/{name}.json")
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(draft)
    out.write(json.dumps(record).encode())
    out.close()
    if files.exists(final) or not files.rename(draft, final):
        files.delete(draft, False)
        raise AlreadyCommitted(f"{final} was written by another job; start again from the version it committed")


def _commit_records(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return (spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                .json(f"{root}/{COMMITS}"))
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(version, path) of the newest committed version, or None."""
    records = _commit_records(spark, root)
    if records is None:
        return None
    row = records.orderBy(F.desc("version"), F.asc("path")).select("version", "path").first()
    return (row["version"], row["path"]) if row else None


def next_version(spark: SparkSession, root: str) -> int:
    latest = latest_commit(spark, root)
    return 1 if latest is None else latest[0] + 1


def with_period_columns(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def write_version(ledger: DataFrame, root: str, version: int,
                  side: dict[str, DataFrame] | None = None) -> str:
    """Write ``ledger`` as ``version`` under ``root`` and commit it; returns its path.

    The ``rebalance`` hint shuffles rows by (year, month) in one pass and lets
    adaptive execution split a month that is too large over several tasks and
    merge small ones, so each month gets few files and no task holds a hot month
    alone. Files are sorted by ledger and id for min/max pruning on read.

    ``side`` outputs (rejects, counts, reports) are written inside the version as
    hidden ``_<name>`` folders, which ledger reads skip, and become visible with
    the same commit record.
    """
    spark = ledger.sparkSession
    path = f"{root}/v{version:09d}-{uuid.uuid4().hex}"
    keyed = with_period_columns(ledger.select(*S.EXPENSE_COLUMNS)).withColumns({
        "attachment_state": attachment_state(F.col("attachment_data"), F.col("attachment_type")),
        "attachment_bytes": F.coalesce(F.length("attachment_data"), F.lit(0)).cast("bigint")})
    order = ["year", "month", "ledger_id", "id"]
    (keyed.hint("rebalance", "year", "month").sortWithinPartitions(*order)
     .write.options(**_SEARCHED).mode("errorifexists").partitionBy("year", "month").parquet(path))
    for name, df in (side or {}).items():
        df.write.mode("errorifexists").parquet(f"{path}/_{name}")
    commit_record(spark, f"{root}/{COMMITS}", f"v{version:09d}", {"version": version, "path": path})
    return path


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """A written version with the ledger columns plus year and month."""
    return spark.read.schema(LEDGER_VERSION).parquet(path)


def read_attachments(spark: SparkSession, path: str) -> DataFrame:
    """The state and size of every receipt in a written version, without its bytes."""
    return spark.read.schema(ATTACHMENTS).parquet(path)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    latest = latest_commit(spark, root)
    return None if latest is None else read_version(spark, latest[1])


def commit_next(ledger: DataFrame, root: str, side: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write ``ledger`` (and its side outputs) as the next version under ``root``
    and return the ledger read back."""
    spark = ledger.sparkSession
    path = write_version(ledger, root, next_version(spark, root), side)
    return read_version(spark, path)


def write_once(table: DataFrame, root: str, name: str, **options: str) -> DataFrame:
    """What was written as ``name`` under ``root``: ``table``, unless an earlier run has
    written it complete. Work of a run that stopped is never read. ``options`` are those of
    Spark's Parquet writer."""
    spark = table.sparkSession
    record = f"{root}/{COMMITS}/{name}.json"
    try:
        found = spark.read.schema("path string").json(record).first()
    except AnalysisException:
        found = None
    if found is None:
        path = f"{root}/{name}-{uuid.uuid4().hex}"
        table.write.options(**options).mode("errorifexists").parquet(path)
        try:
            commit_record(spark, f"{root}/{COMMITS}", name, {"path": path})
        except AlreadyCommitted:  # another run was first, with the same result
            pass
        found = spark.read.schema("path string").json(record).first()
    return spark.read.schema(table.schema).parquet(found["path"])


def read_side(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A side output of the newest committed version, or None."""
    latest = latest_commit(spark, root)
    if latest is None:
        return None
    try:
        return spark.read.parquet(f"{latest[1]}/_{name}")
    except AnalysisException:
        return None
