"""Period reports: totals by month, day and category, shares, statements.

All totals include paid and unpaid expenses, go by ``date`` (never
``payment_date``), skip NULL amounts and give 0 for a group whose amounts are all
NULL. Sums stay in DECIMAL so they do not depend on partitioning; ratios are
doubles. Every aggregation is a partial (map-side) plus final hash aggregation,
so a very large ledger is pre-summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import date_label, expense_label, money_text
from ledgerlake.operators.filters import filter_month, in_month, nonrent_categorized
from ledgerlake.operators.positions import ordered_positions
from ledgerlake.session import shared_dir


def money_sum(amount: Column | str = "amount") -> Column:
    """Sum of non-NULL amounts, 0 when there are none, as DECIMAL(18,2)."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(col), F.lit(0)).cast(S.MONEY)


def share(total: Column, whole: Column) -> Column:
    """``100 * total / whole`` as a double; NULL when ``whole`` is 0."""
    whole_d = whole.cast("double")
    return F.when(whole_d == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * total.cast("double") / whole_d)


def dated(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("date").isNotNull())


# ---- whole-history totals -------------------------------------------------

def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Per ledger and calendar month over all history, labelled ``M/YYYY``."""
    return (
        dated(ledger)
        .groupBy("ledger_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(money_sum().alias("total"))
        .select("ledger_id", "year", "month",
                F.concat_ws("/", F.col("month").cast("string"), F.col("year").cast("string")).alias("label"),
                "total")
    )


def category_totals_all_months(ledger: DataFrame) -> DataFrame:
    """Per ledger, month and category (NULL category is a group) over all history."""
    return (
        dated(ledger)
        .groupBy("ledger_id", F.year("date").alias("year"), F.month("date").alias("month"), "category")
        .agg(money_sum().alias("total"), F.count(F.lit(1)).alias("rows"))
    )


def daily_totals_all_history(ledger: DataFrame) -> DataFrame:
    """Per ledger and calendar day: all spending and the non-rent categorized part."""
    nonrent = F.when(nonrent_categorized(F.col("category")), F.col("amount"))
    return (
        dated(ledger)
        .groupBy("ledger_id", "date")
        .agg(money_sum().alias("total"), money_sum(nonrent).alias("nonrent_total"),
             F.count(F.lit(1)).alias("rows"))
    )


def platform_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Per calendar month across all ledgers, with active ledgers and expenses.

    The distinct ledger count is exact; it de-duplicates (month, ledger) pairs in a
    first aggregation, so the hot ledger is pre-combined inside each task.
    """
    per_ledger = (
        dated(ledger)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "ledger_id")
        .agg(F.sum("amount").alias("t"), F.count(F.lit(1)).alias("n"),
             F.sum(F.when(~F.col("is_paid"), F.col("amount"))).alias("u"))
    )
    return per_ledger.groupBy("year", "month").agg(
        money_sum("t").alias("total"),
        F.count(F.lit(1)).alias("ledgers"),
        F.sum("n").alias("expenses"),
        money_sum("u").alias("unpaid_total"),
    )


# ---- one chosen month -----------------------------------------------------

def category_totals_month(ledger: DataFrame, month: int, year: int) -> DataFrame:
    return (filter_month(ledger, month, year)
            .groupBy("ledger_id", "category").agg(money_sum().alias("total")))


def daily_totals_month(ledger: DataFrame, month: int, year: int) -> DataFrame:
    return (filter_month(ledger, month, year)
            .groupBy("ledger_id", F.dayofmonth("date").alias("day"))
            .agg(money_sum().alias("total")))


def category_share_month(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """Each category's percentage of the ledger's month (NULL category included)."""
    totals = category_totals_month(ledger, month, year)
    whole = F.sum("total").over(Window.partitionBy("ledger_id"))
    return totals.select("ledger_id", "category", "total", share(F.col("total"), whole).alias("share"))


def paid_unpaid_totals(ledger: DataFrame, month: int, year: int) -> DataFrame:
    return (filter_month(ledger, month, year).groupBy("ledger_id").agg(
        money_sum(F.when(F.col("is_paid"), F.col("amount"))).alias("paid_total"),
        money_sum(F.when(~F.col("is_paid"), F.col("amount"))).alias("unpaid_total"),
        F.count(F.when(~F.col("is_paid"), F.lit(1))).alias("unpaid_count"),
    ))


def period_totals(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """Every ledger of the table, also those with nothing in the month: expense
    count, total (0 when none) and the total as Brazilian money text.

    One aggregation over the whole table with the period as a condition inside the
    aggregates, so no join is needed to bring back the empty ledgers.
    """
    cond = in_month(F.col("date"), month, year)
    return (
        ledger.groupBy("ledger_id")
        .agg(F.count(F.when(cond, F.lit(1))).alias("expense_count"),
             money_sum(F.when(cond, F.col("amount"))).alias("total"))
        .withColumn("total_text", money_text(F.col("total")))
    )


def period_statement(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """One month's expenses per ledger, newest first (ties by id), display dates."""
    rows = filter_month(ledger, month, year).select(
        "ledger_id", "id", "name", "amount", "category", "date", "is_paid", "payment_date", "notes")
    ranked = ordered_positions(rows, ["ledger_id"], [F.col("date").desc(), F.col("id").asc()])
    return ranked.select(
        "ledger_id", "id", F.col("position").cast("int").alias("position"), "name", "amount",
        "category", date_label(F.col("date")).alias("date_text"), "is_paid",
        date_label(F.col("payment_date")).alias("payment_text"), "notes")


def write_period_details(ledger: DataFrame, month: int, year: int, path: str) -> None:
    """Write the month's statement, category totals and day totals under ``path``. The
    ledger is read once, for the month's rows that all three need."""
    shared_dir(ledger.sparkSession)
    rows = filter_month(ledger, month, year).select(
        "ledger_id", "id", "name", "amount", "category", "date", "is_paid", "payment_date", "notes").checkpoint()
    details = {"statement": period_statement, "category_totals": category_totals_month, "day_totals": daily_totals_month}
    for name, report in details.items():
        report(rows, month, year).write.mode("errorifexists").parquet(f"{path}/{name}")


def distinct_names(ledger: DataFrame, month: int, year: int) -> DataFrame:
    """A month's distinct names per ledger, most recent first, then by name."""
    names = (filter_month(ledger, month, year).where(F.col("name").isNotNull())
             .groupBy("ledger_id", "name").agg(F.max("date").alias("last_date")))
    ranked = ordered_positions(names, ["ledger_id"], [F.col("last_date").desc(), F.col("name").asc()])
    return ranked.select("ledger_id", "name", "last_date", F.col("position").cast("int").alias("position"))


def expenses_newest_first(ledger: DataFrame) -> DataFrame:
    """Position of every expense within its ledger: newest date first, NULL dates
    last, ties by id."""
    rows = ledger.select("ledger_id", "id", "date")
    return ordered_positions(rows, ["ledger_id"],
                             [F.col("date").desc_nulls_last(), F.col("id").asc()]).select(
        "ledger_id", "id", "date", "position")


# ---- per-row display columns ------------------------------------------------

def date_parts(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", F.year("date").alias("year"), F.month("date").alias("month"),
                         F.dayofmonth("date").alias("day"))


def date_labels(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", date_label(F.col("date")).alias("full"),
                         F.date_format("date", "dd/MM").alias("short"))


def money_format(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", money_text(F.col("amount")).alias("text"))


def expense_labels(ledger: DataFrame) -> DataFrame:
    return ledger.select("id", expense_label(F.col("name"), F.col("amount"), F.col("date"),
                                             F.col("category")).alias("label"))
