"""Data-quality reports over the ledger and the submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import category_position, is_known_category


def ledger_quality_audit(ledger: DataFrame) -> DataFrame:
    """Per ledger, the rows that break each field rule. One aggregation."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    cat = F.col("category")
    return ledger.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("amount").isNull()).alias("null_amount"),
        n(F.col("date").isNull()).alias("null_date"),
        n(cat.isNull()).alias("null_category"),
        n(cat.isNotNull() & ~is_known_category(cat)).alias("unknown_category"),
        n(F.col("amount") == 0).alias("zero_amount"),
        n(F.col("name").isNull() | (F.col("name") == "")).alias("empty_name"),
        n(F.col("is_paid") & F.col("payment_date").isNull()).alias("paid_no_date"),
        n(~F.col("is_paid") & F.col("payment_date").isNotNull()).alias("unpaid_with_date"))


def category_resolve(ledger: DataFrame) -> DataFrame:
    """Per distinct stored category (NULL included): the resolved value (NULL is
    ``Outros``), whether it is known exactly, its list position and its rows."""
    counts = ledger.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    resolved = F.coalesce(F.col("category"), F.lit(S.DEFAULT_CATEGORY))
    return counts.select("category", resolved.alias("resolved"),
                         is_known_category(resolved).alias("is_known"),
                         category_position(resolved).alias("position"), "rows")


def repeated_expenses(ledger: DataFrame) -> DataFrame:
    """Groups of at least two rows alike in ledger, name, amount, date and
    category (NULL matches NULL), with their ids in code-point order.

    Grouping treats NULLs as equal. The id list is the output itself; its partial
    aggregation still collects each task's share of a group before the shuffle."""
    keys = ["ledger_id", "name", "amount", "date", "category"]
    groups = ledger.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                       F.collect_list("id").alias("_ids"))
    return (groups.where(F.col("copies") >= 2)
            .select(*keys, "copies", F.sort_array("_ids").alias("ids"))
            .withColumn("first_id", F.col("ids")[0]))


def retried_requests(inserts: DataFrame) -> DataFrame:
    """Submissions delivered more than once, with their batches."""
    return (inserts.groupBy("ledger_id", "request_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"))
        .where(F.col("deliveries") >= 2))
