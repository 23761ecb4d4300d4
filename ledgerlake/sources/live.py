"""One ledger that jobs change in turn, each starting from what the last one left.

The ledger is a set of month folders, ``<root>/attempt=<a>/year=<y>/month=<m>``. A step
writes new month folders and then commits one record that lists all folders the ledger
now consists of. An append only adds folders; a rewrite replaces the folders that hold
an affected expense and leaves the others' files as they are.

A step is visible complete or not at all, and each one is committed once: repeating it
changes nothing. If another writer commits first, the step is worked out again from what
that writer left, so neither change is lost. Folders of stopped attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schema as S
from ledgerlake.operators.changes import KEY
from ledgerlake.sources.versions import COMMITS, AlreadyCommitted, commit_record, with_period_columns

_RECORD = "version long, step string, attempt string, folders array<string>"
_FILES = T.StructType(S.EXPENSE_FIELDS + [
    T.StructField("attempt", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])

Sides = dict[str, DataFrame]


def _records(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_RECORD).json(f"{root}/{COMMITS}")
    except AnalysisException:
        return spark.createDataFrame([], _RECORD)


def _read_folders(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """The expenses in some month folders, with year, month and their ``_folder``."""
    if not folders:
        return with_period_columns(spark.createDataFrame([], S.EXPENSES)).withColumn("_folder", F.lit(""))
    folder = F.regexp_extract("_metadata.file_path", r"(attempt=[^/]+/year=[^/]+/month=[^/]+)/[^/]+$", 1)
    return (spark.read.schema(_FILES).option("basePath", root).parquet(*[f"{root}/{name}" for name in folders])
            .select(*S.EXPENSE_COLUMNS, "year", "month", folder.alias("_folder")))


def _folders_of(rows: DataFrame) -> set[str]:
    return {name for name, in rows.select("_folder").distinct().collect()}  # one for each month and append


def read_ledger(spark: SparkSession, root: str, step: str | None = None) -> DataFrame | None:
    """The ledger with year and month columns as its last committed step left it, or as
    ``step`` did; None if there is no such step."""
    records = _records(spark, root)
    if step is not None:
        records = records.where(F.col("step") == step)
    record = records.orderBy(F.desc("version")).first()
    return record and _read_folders(spark, root, record["folders"]).drop("_folder")


def read_side_output(spark: SparkSession, root: str, step: str, name: str) -> DataFrame | None:
    """What a committed step wrote beside the ledger, such as its rejects."""
    record = _records(spark, root).where(F.col("step") == step).first()
    return record and spark.read.parquet(f"{root}/_{name}/{record['attempt']}")


def _commit(spark: SparkSession, root: str, step: str,
            change: Callable[[list[str]], tuple[DataFrame, set[str], Sides]]) -> None:
    """Commit ``change``, which takes the ledger's folders and gives new rows, the folders
    that they replace and side outputs."""
    while _records(spark, root).where(F.col("step") == step).isEmpty():
        latest = _records(spark, root).orderBy(F.desc("version")).first() or Row(version=0, folders=[])
        rows, replaced, sides = change(latest["folders"])
        attempt = uuid.uuid4().hex
        order = ["year", "month", "ledger_id", "id"]
        (with_period_columns(rows.select(*S.EXPENSE_COLUMNS)).hint("rebalance", "year", "month")
         .sortWithinPartitions(*order).write.partitionBy("year", "month").parquet(f"{root}/attempt={attempt}"))
        for name, side in sides.items():
            side.write.parquet(f"{root}/_{name}/{attempt}")
        written = _folders_of(_read_folders(spark, root, [f"attempt={attempt}"]))
        version = latest["version"] + 1
        record = {"version": version, "step": step, "attempt": attempt,
                  "folders": sorted(set(latest["folders"]) - replaced | written)}
        try:
            commit_record(spark, f"{root}/{COMMITS}", f"v{version:09d}", record)
        except AlreadyCommitted:
            continue  # another writer was first: start again from its ledger


def append(spark: SparkSession, root: str, step: str, new_rows: Callable[[DataFrame], tuple[DataFrame, Sides]]) -> None:
    """Commit ``step``: add the rows that ``new_rows`` makes from the current ledger. No
    stored file changes."""
    def change(folders: list[str]) -> tuple[DataFrame, set[str], Sides]:
        rows, sides = new_rows(_read_folders(spark, root, folders))
        return rows, set(), sides
    _commit(spark, root, step, change)


def rewrite(spark: SparkSession, root: str, step: str, keys: DataFrame, changed: Callable[[DataFrame], DataFrame],
            sides: Callable[[DataFrame], Sides]) -> None:
    """Commit ``step``: replace the months that hold an expense of ``keys`` (ledger_id, id)
    by what ``changed`` makes of their rows. ``sides`` takes the whole current ledger."""
    def change(folders: list[str]) -> tuple[DataFrame, set[str], Sides]:
        ledger = _read_folders(spark, root, folders)
        touched = _folders_of(ledger.select(*KEY, "_folder").join(keys.select(*KEY).distinct(), KEY, "left_semi"))
        return changed(_read_folders(spark, root, sorted(touched))), touched, sides(ledger)
    _commit(spark, root, step, change)
