"""Stored attachments: state per expense, counts per ledger, PDF export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import attachment_state, data_uri
from ledgerlake.functions.attachments import file_name_or_default
from ledgerlake.operators.filters import filter_month


def _state(df: DataFrame) -> DataFrame:
    return df.withColumn("state", attachment_state(F.col("attachment_data"), F.col("attachment_type")))


def attachment_classify(ledger: DataFrame) -> DataFrame:
    """``state`` and size in ``bytes`` of every expense's attachment. What ``read_attachments``
    gives of a written ledger version has both, so no file is read."""
    if "attachment_state" in ledger.columns:
        return ledger.select("id", "ledger_id", F.col("attachment_state").alias("state"), F.col("attachment_bytes").alias("bytes"))
    return _state(ledger).select(
        "id", "ledger_id", "state",
        F.coalesce(F.length("attachment_data"), F.lit(0)).cast("bigint").alias("bytes"))


def attachment_state_counts(ledger: DataFrame) -> DataFrame:
    return (_state(ledger).groupBy("ledger_id", "state").agg(
        F.count(F.lit(1)).alias("expenses"),
        F.coalesce(F.sum(F.length("attachment_data")), F.lit(0)).cast("bigint").alias("bytes")))


def attachment_export(ledger: DataFrame) -> DataFrame:
    """Every stored PDF as a download URI with its file name (default ``Anexo``)."""
    return (_state(ledger).where(F.col("state") == "pdf").select(
        "id", "ledger_id", file_name_or_default(F.col("attachment_name")).alias("file_name"),
        data_uri(F.col("attachment_data")).alias("data_uri")))


def receipt_gallery(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """One month's expenses with attachment state, and a link for each PDF."""
    rows = _state(filter_month(ledger, month, year))
    pdf = F.col("state") == "pdf"
    return rows.select(
        "ledger_id", "id", "state",
        F.when(pdf, file_name_or_default(F.col("attachment_name"))).alias("file_name"),
        F.when(pdf, data_uri(F.col("attachment_data"))).alias("data_uri"))
