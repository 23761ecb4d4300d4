"""Bills that return every month, and each household's spending beside all others'.

Expenses are summed per ledger, month and name or category first. Ranking all households of
a year and category uses positions that spread over many tasks (see ``positions``), since
such a group grows with the number of ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators.positions import ordered_positions
from ledgerlake.operators.reports import dated, money_sum

#: White space at the ends of a name, no-break spaces included.
OUTER_SPACE = r"^[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+|[\x09-\x0D\x1C-\x20\x{85}\p{Z}]+$"
LEAST_MONTHS = 3  # months in a row that make a bill


def recurring_bills(ledger: DataFrame) -> DataFrame:
    """Every unbroken run of at least three months that each have an expense of one name.

    ``bill`` is the name in lower case without outer white space. ``first_total`` and
    ``last_total`` show how the amount developed; ``stopped`` is true if the ledger has any
    expense in a later month. Expenses without a date or name don't count.
    """
    expenses = dated(ledger).select(
        "ledger_id", "amount", (F.year("date") * 12 + F.month("date") - 1).alias("month"),
        F.lower(F.regexp_replace("name", OUTER_SPACE, "")).alias("bill"))
    latest = expenses.groupBy("ledger_id").agg(F.max("month").alias("latest"))
    months = expenses.where("bill <> ''").groupBy("ledger_id", "bill", "month").agg(money_sum().alias("total"))
    # Months in a row keep the same distance from their place in the list.
    place = F.row_number().over(Window.partitionBy("ledger_id", "bill").orderBy("month"))
    runs = (months.withColumn("run", F.col("month") - place).groupBy("ledger_id", "bill", "run")
            .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).alias("months"),
                 F.min_by("total", "month").alias("first_total"), F.max_by("total", "month").alias("last_total"))
            .where(F.col("months") >= LEAST_MONTHS))

    def first_day(month: str):
        return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))

    return runs.join(latest, "ledger_id").select(
        "ledger_id", "bill", first_day("first").alias("first_month"), first_day("last").alias("last_month"),
        "months", "first_total", "last_total", (F.col("latest") > F.col("last")).alias("stopped"))


def peer_comparison(ledger: DataFrame) -> DataFrame:
    """What each ledger spends a month on each category of a year, beside all ledgers that
    have the category that year.

    ``average`` is per month in which the ledger has any expense. ``typical`` is the median
    of all ``households``, ``position`` 1 plus the number of them that spend more.
    """
    expenses = dated(ledger).select("ledger_id", F.year("date").alias("year"), F.month("date").alias("month"), "category", "amount")
    monthly = expenses.groupBy("ledger_id", "year", "month", "category").agg(money_sum().alias("total"))
    active = monthly.groupBy("ledger_id", "year").agg(F.count_distinct("month").alias("active"))
    averages = (monthly.where("category is not null").groupBy("ledger_id", "year", "category").agg(money_sum("total").alias("total"))
                .join(active, ["ledger_id", "year"])
                .select("ledger_id", "year", "category", F.round(F.col("total") / F.col("active"), 2).cast(S.MONEY).alias("average")))
    placed = ordered_positions(averages, ["year", "category"], [F.desc("average"), F.col("ledger_id")], "place").checkpoint()

    group = ["year", "category"]
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("households"))
    # Positions in the middle: one for an odd number of households, two for an even one.
    middle = F.col("place").isin([F.floor((F.col("households") + more) / 2) for more in (1, 2)])
    typical = (placed.join(sizes, group).where(middle)
               .groupBy(*group, "households").agg((F.sum("average").cast("double") / F.count(F.lit(1))).alias("typical")))
    equal = placed.groupBy(*group, "average").agg(F.min("place").alias("position"))
    return (placed.join(equal, [*group, "average"]).join(typical, group)
            .select("ledger_id", "year", "category", "average", "households", "typical", "position"))
