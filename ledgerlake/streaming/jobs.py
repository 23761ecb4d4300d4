"""Streaming ingest jobs.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a checkpoint
folder, both on storage shared by the cluster, and returns the running query. It appends
what arrives to a Parquet table with Spark's own file sink, which writes every row exactly
once across restarts. The ``read_*`` functions apply the rules of the batch jobs to that
table, so the order in which rows arrive never changes a result.

``trigger_once=True`` processes what is available and stops (``availableNow``), which is how
a scheduled job or a test drives a stream to completion.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake import schema as S
from ledgerlake.functions import utc_date
from ledgerlake.operators import changes
from ledgerlake.sources import exports, receipts


def _append(stream: DataFrame, output: str, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _appended(spark: SparkSession, output: str, schema: T.StructType | str) -> DataFrame:
    """What a stream has written so far; nothing if it hasn't begun."""
    try:
        return spark.read.schema(schema).parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_stream_table(spark: SparkSession, folder: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_receipt_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Files landing in the receipt folder, as a stream in the binaryFile schema."""
    return (spark.readStream.format("binaryFile").schema(S.RECEIPT_FILES)
            .option("recursiveFileLookup", "true").load(folder))


def read_export_stream(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines export files landing in ``folder``, as (source_file, line_no,
    exported_at, line) rows; each file is read whole so lines keep their numbers
    and the file's modification time stands for its export time."""
    files = (spark.readStream.format("text").option("wholetext", True).load(folder)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("exported_at"),
                     F.col("value")))
    lines = files.select("source_file", "exported_at",
                         F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"))
    return lines.where(F.col("line") != "").select(
        "source_file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "exported_at", "line")


# ---- inserts ------------------------------------------------------------------

def start_insert_ingest(inserts: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every delivery of a submission as it arrives."""
    return _append(inserts, output, checkpoint, trigger_once)


def _submissions(spark: SparkSession, output: str) -> DataFrame:
    return changes.submissions(_appended(spark, output, S.EXPENSE_INSERTS)).withColumn(
        "error", changes.validation_error(F.col("name"), F.col("amount")))


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Accepted submissions as ledger rows, with request_id. Retries count once, and a late
    delivery that ranks first replaces the earlier choice."""
    return changes.as_ledger_rows(_submissions(spark, output).where("error is null"))


def read_ingest_rejects(spark: SparkSession, output: str) -> DataFrame:
    return _submissions(spark, output).where("error is not null").select("ledger_id", "request_id", "batch_id", "error")


# ---- edits --------------------------------------------------------------------

def start_edit_apply(edits: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every edit as it arrives."""
    return _append(edits, output, checkpoint, trigger_once)


def read_edited_ledger(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """The ledger with all edits so far applied: the highest seq wins, however late it came."""
    return changes.edit_expenses(ledger, _appended(spark, output, S.EXPENSE_EDITS)).ledger


def read_edit_rejects(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """Every edit so far that changes nothing, with its reason."""
    return changes.edit_rejects(ledger, _appended(spark, output, S.EXPENSE_EDITS))


# ---- export documents -----------------------------------------------------------

def _read_lines(docs: DataFrame) -> DataFrame:
    """Readable lines as typed documents; of the others only the ``line`` itself."""
    return exports.typed_documents(docs).unionByName(exports.quarantine(docs), allowMissingColumns=True)


def _imported(spark: SparkSession, output: str) -> DataFrame:
    return _appended(spark, output, _read_lines(spark.createDataFrame([], S.EXPENSE_DOCS)).schema)


def start_export_import(docs: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every export line as a typed document, or as it is if it can't be read."""
    return _append(_read_lines(docs), output, checkpoint, trigger_once)


def read_imported_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The latest version of each document so far, with its ``errors``."""
    return exports.latest_documents(_imported(spark, output).where("line is null")).select(*S.EXPENSE_COLUMNS, "errors")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Lines that couldn't be read, with file and line number."""
    return _imported(spark, output).where("line is not null").select(*S.EXPENSE_DOCS.names)


# ---- receipts -----------------------------------------------------------------

def start_receipt_ingest(files: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every file of the receipt folder as it lands."""
    return _append(files, output, checkpoint, trigger_once)


def read_receipted_ledger(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """The ledger with the newest supported file so far attached to each expense."""
    return receipts.attach_receipts(ledger, _appended(spark, output, S.RECEIPT_FILES))


def read_unmatched_receipts(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """Files so far that no expense of the ledger belongs to."""
    outcomes = receipts.receipt_outcomes(ledger, _appended(spark, output, S.RECEIPT_FILES))
    return outcomes.where("outcome = 'no_expense'").drop("outcome")


# ---- deletes ------------------------------------------------------------------

def start_delete_apply(deletes: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every delete request as it arrives."""
    return _append(deletes, output, checkpoint, trigger_once)


def read_after_deletes(spark: SparkSession, ledger: DataFrame, output: str) -> DataFrame:
    """The ledger without the expenses named by requests so far, however often."""
    return changes.delete_expenses(ledger, _appended(spark, output, S.EXPENSE_DELETES))


# ---- running monthly totals -------------------------------------------------------

#: Submissions are spread over this many groups by hash, and a group's state is read and
#: written as a whole: one call of Python serves many submissions, however many there are.
_STATE_GROUPS = 1 << 14
#: A submission's key, then a delivery as it ranks among those of its submission: times in
#: microseconds, money in cents.
_DELIVERY = ["ledger_id", "request_id", "batch_id", "submitted_at", "invalid", "name", "cents", "date"]
_CHANGES = "ledger_id long, date long, cents long, submissions int"


def _ranked(delivery: list) -> tuple:
    return tuple((value is not None, value) for value in delivery[2:])


def _count_best(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first-ranking delivery of each of the group's submissions. Where it changes,
    take back what the old one added to its month and add the new one."""
    old = {(each[0], each[1]): each for each in json.loads(state.get[0])} if state.exists else {}
    better: dict[tuple, list] = {}
    for rows in deliveries:
        for row in map(json.loads, rows["delivery"]):
            submission = row["ledger_id"], row["request_id"]
            delivery, best = [row[name] for name in _DELIVERY], better.get(submission) or old.get(submission)
            if best is None or _ranked(delivery) < _ranked(best):
                better[submission] = delivery
    if better:
        state.update((json.dumps([*(old | better).values()], ensure_ascii=False, separators=(",", ":")),))
        counted = [(each[0], each[7], sign * each[6], sign) for submission, new in better.items()
                   for each, sign in ((old.get(submission), -1), (new, 1)) if each and not each[4]]
        if counted:
            columns = zip(["ledger_id", "date", "cents", "submissions"], zip(*counted, strict=True), strict=True)
            yield pd.DataFrame({name: pd.array(values, "Int64") for name, values in columns})


def start_monthly_totals(inserts: DataFrame, output: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running totals of accepted submissions per ledger and month.

    Spark's state store keeps the delivery of each submission that counts: lowest batch_id,
    then earliest, valid first, then by the remaining columns. One that ranks before it may
    arrive at any time; the table gets the difference. No watermark is set, so no row is
    ever dropped for lateness.
    """
    invalid = changes.validation_error(F.col("name"), F.col("amount")).isNotNull()
    delivery = inserts.select(
        "ledger_id", "request_id", "batch_id", F.unix_micros("submitted_at").alias("submitted_at"), invalid.alias("invalid"),
        "name", (F.col("amount") * 100).cast("long").alias("cents"), F.unix_micros("date").alias("date"))
    # As JSON text, since pandas would round large numbers in a column that also has NULLs.
    deliveries = delivery.select(
        F.pmod(F.xxhash64("ledger_id", "request_id"), F.lit(_STATE_GROUPS)).alias("state_group"),
        F.to_json(F.struct(*_DELIVERY), {"ignoreNullFields": "false"}).alias("delivery"))
    counted = deliveries.groupBy("state_group").applyInPandasWithState(
        _count_best, _CHANGES, "deliveries string", "append", GroupStateTimeout.NoTimeout)
    return _append(counted, output, checkpoint, trigger_once)


def read_monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    """``total`` and number of ``submissions`` of every ledger and month that has any."""
    day = utc_date(F.timestamp_micros("date"))
    total = F.sum(F.col("cents").cast("decimal(20,0)")) * F.lit("0.01").cast("decimal(3,2)")
    return (_appended(spark, output, _CHANGES)
            .groupBy("ledger_id", F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(total.cast(S.MONEY).alias("total"), F.sum("submissions").alias("submissions"))
            .where("submissions > 0"))
