"""What a ledger still has to pay, how good its forecasts were, the chart data of a
year, and categories for expenses without one.

Everything is summed per ledger and month (or day, or name) first; windows run over
those sums only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import is_known_category
from ledgerlake.operators.annual import growth, monthly_changes, monthly_series
from ledgerlake.operators.filters import filter_year, nonrent_categorized
from ledgerlake.operators.reports import money_sum

_SPACE = r"[\s\p{Z}]+"


def payables_by_month(ledger: DataFrame) -> DataFrame:
    """Per ledger and month: what was spent (``incurred``), what was paid, and what was
    still open at the month's end (``open_after``).

    An expense is incurred in the month of its date and, if paid, paid in the month of
    its payment date (of its date if there is none). Expenses without a date or an
    amount don't count. ``open_after`` is negative when more was paid ahead than is due.
    """
    day = F.when(F.col("is_paid"), F.coalesce("payment_date", "date"))
    nothing = F.lit(0).cast(S.MONEY)
    entries = F.array(F.struct(F.col("date").alias("day"), F.col("amount").alias("incurred"), nothing.alias("paid")),
                      F.struct(day.alias("day"), nothing.alias("incurred"), F.col("amount").alias("paid")))
    months = (ledger.where("date is not null and amount is not null")
              .select("ledger_id", F.inline(entries)).where("day is not null")
              .groupBy("ledger_id", F.year("day").alias("year"), F.month("day").alias("month"))
              .agg(money_sum("incurred").alias("incurred"), money_sum("paid").alias("paid")))
    so_far = (Window.partitionBy("ledger_id").orderBy("year", "month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.withColumn("open_after", F.sum(F.col("incurred") - F.col("paid")).over(so_far).cast(S.MONEY))


def forecast_backtest(ledger: DataFrame, span: int = S.FORECAST_SPAN) -> DataFrame:
    """Every forecast that could have been made, beside what the month really cost.

    Each month from a year's ``span``-th one on forecasts the next calendar month, by the
    rule of ``annual.forecast``. ``year`` and ``month`` are the month forecast; only
    months with expenses are returned. ``forecast`` is NULL where a growth is undefined,
    ``ratio`` (forecast / actual) also where nothing was spent.
    """
    of_year = Window.partitionBy("ledger_id", "year").orderBy("month")
    of_ledger = Window.partitionBy("ledger_id").orderBy("year", "month")
    back = range(span - 1, -1, -1)
    spent = sum((F.lag("total", i).over(of_year) for i in back), F.lit(0))
    grown = sum((F.lag("pct", i).over(of_year) for i in back), F.lit(0.0))
    months = monthly_changes(monthly_series(ledger)).select(
        "ledger_id", F.row_number().over(of_year).alias("place"),
        (spent.cast("double") / span * (F.lit(1.0) + grown / span / F.lit(100.0))).alias("forecast"),
        (F.col("year") * 12 + F.col("month")).alias("made"),
        F.lead(F.struct("year", "month", "total")).over(of_ledger).alias("next"))
    return (months.where(F.col("place") >= span)
            .where(F.col("next.year") * 12 + F.col("next.month") == F.col("made") + 1)
            .select("ledger_id", "next.year", "next.month", "forecast", F.col("next.total").alias("actual"),
                    F.try_divide("forecast", F.col("next.total").cast("double")).alias("ratio")))


def year_charts(ledger: DataFrame, year: int) -> DataFrame:
    """The annual charts of all ledgers as one table of ``chart`` entries with a ``total``.

    ``month`` entries name their month and its percent ``growth``, ``category`` entries
    their category, ``day`` entries a date and a category other than rent. The year is
    read once and summed by day and category before it is split into charts.
    """
    by_day = (filter_year(ledger, year).groupBy("ledger_id", "date", "category")
              .agg(F.sum("amount").alias("amount")))

    def entry(chart: str, wanted: Column | None = None, **named: Column) -> Column:
        fields = {"month": "int", "date": "date", "category": "string"}
        made = F.struct(F.lit(chart).alias("chart"), *[
            named.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields.items()])
        return made if wanted is None else F.when(wanted, made)

    category = F.col("category")
    entries = F.array(entry("month", month=F.month("date")),
                      entry("category", category.isNotNull(), category=category),
                      entry("day", nonrent_categorized(category), date=F.col("date"), category=category))
    totals = (by_day.select("ledger_id", "amount", F.explode(F.array_compact(entries)).alias("entry"))
              .select("ledger_id", "amount", "entry.*")
              .groupBy("ledger_id", "chart", "month", "date", "category").agg(money_sum().alias("total")))
    previous = F.lag("total").over(Window.partitionBy("ledger_id", "chart").orderBy("month"))
    return totals.withColumn("growth", F.when(F.col("chart") == "month", growth(F.col("total"), previous)))


def _best(by: str, counts: DataFrame) -> DataFrame:
    """For each value of ``by`` its most frequent category, and that category's share."""
    most = F.max(F.struct("n", "category"))
    return (counts.groupBy(by).agg(most.alias("most"), F.sum("n").alias("total"))
            .select(by, "most.category", (F.col("most.n") / (F.col("total") + 1)).alias("share")))


def suggest_categories(ledger: DataFrame) -> DataFrame:
    """A category for every expense without one: ``id``, ``ledger_id``, ``name``,
    ``suggested``.

    Learns from all expenses with a known category. A name that some of them have, in
    any case and with any space around it, gets their most frequent category; another
    name that of its most telling word; a name without such a word gets ``Outros``.
    """
    trimmed = F.regexp_replace("name", f"^{_SPACE}|{_SPACE}$", "")
    named = ledger.select("id", "ledger_id", "name", "category", F.lower(trimmed).alias("key"))
    counts = (named.where(is_known_category(F.col("category")) & (F.col("key") != ""))
              .groupBy("key", "category").agg(F.count(F.lit(1)).alias("n")))
    by_name = _best("key", counts).select("key", "category")
    word = F.explode(F.array_distinct(F.split("key", _SPACE))).alias("word")
    by_word = _best("word", counts.select("category", "n", word).groupBy("word", "category").agg(F.sum("n").alias("n")))

    wanted = named.where("category is null").drop("category")
    new_names = wanted.select("key").where("key <> ''").distinct().join(by_name, "key", "left_anti")
    by_best_word = (new_names.select("key", word).join(by_word, "word")
                    .groupBy("key").agg(F.max(F.struct("share", "category"))["category"].alias("category")))
    return (wanted.join(by_name.unionByName(by_best_word), "key", "left")
            .select("id", "ledger_id", "name", F.coalesce("category", F.lit(S.DEFAULT_CATEGORY)).alias("suggested")))
