"""Keep monthly totals right after changes, from the changed expenses alone.

A change takes the old state of each expense it reaches out of its month and puts the new
state into its month. Added to the stored totals, these differences give the new totals, so
neither untouched months nor untouched expenses are summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import utc_date
from ledgerlake.operators.changes import KEY, delete_keys, submissions, usable_edits, validation_error
from ledgerlake.operators.reports import dated, money_sum

MONTH = ["ledger_id", "year", "month"]


def _by_month(expenses: DataFrame, sign: int) -> DataFrame:
    """Signed numbers and sums of dated expenses per month."""
    return (dated(expenses).groupBy("ledger_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg((F.count(F.lit(1)) * sign).alias("expenses"), (money_sum() * sign).cast(S.MONEY).alias("total")))


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """``expenses`` (how many) and ``total`` of every ledger and month that has any."""
    return _by_month(ledger, 1)


def month_differences(ledger: DataFrame, inserts: DataFrame, edits: DataFrame, deletes: DataFrame) -> DataFrame:
    """By how much edits, then deletes, then inserts change each month they reach.

    Of the ledger only three columns of the expenses named by an edit or a delete are used.
    """
    amended = (usable_edits(edits.select("seq", *KEY, "amount", "date")).groupBy(*KEY)
               .agg(F.max_by(F.struct("amount", "date"), "seq").alias("new")))
    gone = delete_keys(deletes)
    reached = amended.select(*KEY).union(gone).distinct()
    before = ledger.select(*KEY, "amount", "date").join(reached, KEY, "left_semi")
    after = (before.join(gone, KEY, "left_anti").join(amended, KEY, "left")
             .select("ledger_id", *[F.when(F.col("new").isNull(), F.col(name)).otherwise(F.col(f"new.{name}")).alias(name)
                                    for name in ("amount", "date")]))
    # Files of submissions decide nothing here but ties, and those can't change a total.
    narrow = inserts.withColumns({name: F.lit(None).cast(inserts.schema[name].dataType) for name in S.ATTACHMENT_COLUMNS})
    added = (submissions(narrow).where(validation_error(F.col("name"), F.col("amount")).isNull())
             .select("ledger_id", "amount", utc_date(F.col("date")).alias("date")))
    return (_by_month(before, -1).union(_by_month(after, 1)).union(_by_month(added, 1))
            .groupBy(*MONTH).agg(F.sum("expenses").alias("expenses"), F.sum("total").cast(S.MONEY).alias("total")))


def apply_differences(totals: DataFrame, differences: DataFrame) -> DataFrame:
    """The new totals; months that are left without expenses disappear."""
    return (totals.union(differences.select(*totals.columns)).groupBy(*MONTH)
            .agg(F.sum("expenses").alias("expenses"), F.sum("total").cast(S.MONEY).alias("total")).where("expenses > 0"))


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose number of expenses or total differs, with both totals; NULL where the
    month has no expenses."""
    both = (before.select(*MONTH, F.struct("expenses", "total").alias("old"))
            .join(after.select(*MONTH, F.struct("expenses", "total").alias("new")), MONTH, "full"))
    return (both.where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*MONTH, F.col("old.total").alias("total_before"), F.col("new.total").alias("total_after")))
