"""Erase one ledger from every stored table, raw exports and receipts included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources import exports, receipts


def _lines_of(docs: DataFrame, ledger_id: int) -> DataFrame:
    """Export lines with ``_erased``: whether they belong to the ledger.

    A document belongs to it if it names the ledger, or if another version of the document
    (with the same id, in any file) does. A line that can't be read does if the ledger's
    number stands in it.
    """
    parsed = exports.parse_lines(docs)
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    number = F.when(F.schema_of_variant(F.expr("variant_get(_v, '$.ledger_id')")) != "STRING",
                    F.expr("try_variant_get(_v, '$.ledger_id', 'decimal(38,9)')"))
    oid = F.when(is_object & (F.schema_of_variant(F.expr("variant_get(_v, '$._id[\"$oid\"]')")) == "STRING"),
                 F.expr("try_variant_get(_v, '$._id[\"$oid\"]', 'string')"))
    mentioned = F.col("line").rlike(rf"(?<![0-9]){ledger_id}(?![0-9])")
    tagged = parsed.select(*docs.columns, oid.alias("_document"), F.coalesce(
        F.when(is_object, number == F.lit(ledger_id)).otherwise(mentioned), F.lit(False)).alias("_own"))
    own = tagged.where("_own and _document is not null").select(F.col("_document").alias("_erased_document")).distinct()
    return (tagged.join(own, F.col("_document") == F.col("_erased_document"), "left")
            .select(*docs.columns, (F.col("_own") | F.col("_erased_document").isNotNull()).alias("_erased")))


def mark_ledger(name: str, table: DataFrame, ledger_id: int) -> DataFrame:
    """The stored table ``name`` with ``_erased``: whether a row belongs to the ledger."""
    if name == "expense_docs":
        return _lines_of(table, ledger_id)
    if name == "receipt_files":
        described = receipts.describe_files(table).withColumnRenamed("ledger_id", "_owner")
        return described.select(*table.columns, F.coalesce(F.col("_owner") == ledger_id, F.lit(False)).alias("_erased"))
    return table.withColumn("_erased", F.coalesce(F.col("ledger_id") == ledger_id, F.lit(False)))


def erase_ledger(tables: dict[str, DataFrame], ledger_id: int, output: str) -> DataFrame:
    """Write all ``tables`` without the ledger's rows as ``<output>/<name>.parquet``, and
    count per table the rows before, erased and after.

    ``output`` must be new. Nothing of the ledger is written to it, not even for a while, so
    no state of the new tables holds an erased row. After a stop, start again with another
    folder.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, table in tables.items():
        marked = mark_ledger(name, table, ledger_id)
        marked.where("not _erased").drop("_erased").write.mode("errorifexists").parquet(f"{output}/{name}.parquet")
        counts.append((name, table.count(), spark.read.parquet(f"{output}/{name}.parquet").count()))
    return spark.createDataFrame([(name, before, before - after, after) for name, before, after in counts],
                                 "table_name string, rows_before bigint, erased bigint, rows_after bigint")
