"""Annual analysis: monthly series and their change, forecast, top categories,
saving tip, daily spike alert and the day x category matrix.

Rules of the analysis:

* A year's series holds only months that have rows; gaps are skipped, never
  filled with 0, and December never precedes the next January.
* Growth of the first month is 0; 0 -> 0 is 0; 0 -> anything else has no defined
  growth (NULL), and a forecast over such a month is ``undefined_growth``.
* Category rankings ignore rows without a category; ties go to the smallest
  category in code-point order.

Windows here run after aggregation, over at most twelve months (or a ledger-year's
categories), so no window ever sees raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.functions import day_label, with_percent_text
from ledgerlake.operators.filters import filter_year, nonrent_categorized
from ledgerlake.operators.reports import dated, money_sum, share
from ledgerlake.session import shared_dir

# The advice for the categories that have one, as the dashboard shows it.
SAVING_TIPS = {
    "Energia": "Para reduzir o consumo de energia, tente desligar dispositivos quando não estiverem em uso "
               "ou investir em aparelhos mais eficientes.",
    "Água": "Considere o uso de redutores de fluxo em torneiras e chuveiros para economizar água.",
    "Internet": "Verifique se está pagando por uma velocidade de internet que realmente precisa. "
                "Em alguns casos, planos mais baratos podem atender suas necessidades.",
}


# ---- monthly series -------------------------------------------------------

def monthly_series(ledger: DataFrame) -> DataFrame:
    """(ledger_id, year, month, total) for every month with dated rows."""
    return (dated(ledger)
            .groupBy("ledger_id", F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(money_sum().alias("total")))


def growth(total: Column, previous: Column) -> Column:
    """Percent change against the previous month with rows (see module rules)."""
    t, p = total.cast("double"), previous.cast("double")
    return (F.when(previous.isNull(), F.lit(0.0))
            .when((p == 0) & (t == 0), F.lit(0.0))
            .when(p == 0, F.lit(None).cast("double"))
            .otherwise((t / p - F.lit(1.0)) * F.lit(100.0)))


def monthly_changes(series: DataFrame) -> DataFrame:
    """Add ``pct`` (double) and ``change`` (decimal, 0 for the first month)."""
    w = Window.partitionBy("ledger_id", "year").orderBy("month")
    prev = F.lag("total").over(w)
    return (series.withColumn("_prev", prev)
            .withColumn("pct", growth(F.col("total"), F.col("_prev")))
            .withColumn("change", F.coalesce(F.col("total") - F.col("_prev"), F.lit(0)).cast(S.MONEY))
            .drop("_prev"))


def monthly_percent_text(series: DataFrame) -> DataFrame:
    """Each month's change against the previous month with rows, as percent text."""
    previous = F.lag("total").over(Window.partitionBy("ledger_id", "year").orderBy("month"))
    return (series.withColumn("_prev", F.coalesce(previous, F.col("total")))
            .transform(with_percent_text, "pct_text", F.col("total"), F.col("_prev"))
            .select("ledger_id", "year", "month", "pct_text"))


def monthly_totals_year(ledger: DataFrame, year: int) -> DataFrame:
    return monthly_series(filter_year(ledger, year)).select("ledger_id", "month", "total")


def monthly_average(series: DataFrame) -> DataFrame:
    """Average over the months that have rows, not over twelve."""
    return series.groupBy("ledger_id", "year").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        (F.sum("total").cast("double") / F.count(F.lit(1))).alias("average"))


def monthly_value_change(changes: DataFrame) -> DataFrame:
    return changes.select(
        "ledger_id", "year", "month", "change",
        F.when(F.col("change") > 0, "increase").when(F.col("change") < 0, "decrease")
        .otherwise("unchanged").alias("direction"),
        F.abs("change").cast(S.MONEY).alias("size"))


def forecast(changes: DataFrame, span: int = S.FORECAST_SPAN) -> DataFrame:
    """Next-month forecast per ledger-year from the last ``span`` months:
    ``mean(t) * (1 + mean(g) / 100)`` with status ``ok``, ``insufficient_data``
    (fewer than ``span`` months) or ``undefined_growth`` (a NULL growth among them).

    The months of one ledger-year (at most twelve) are gathered into a sorted array
    and the tail is read with array functions; money is summed in decimals and
    growth added in month order before dividing.
    """
    per_year = changes.groupBy("ledger_id", "year").agg(
        F.sort_array(F.collect_list(F.struct("month", "total", "pct"))).alias("m"))
    last = F.slice(F.col("m"), -span, span)
    t_sum = F.aggregate(last, F.lit(0).cast("decimal(28,2)"),
                        lambda acc, x: (acc + x["total"]).cast("decimal(28,2)"))
    g_sum = F.aggregate(last, F.lit(0.0), lambda acc, x: acc + x["pct"])
    has_null = F.exists(last, lambda x: x["pct"].isNull())
    enough = F.size("m") >= span
    value = (t_sum.cast("double") / span) * (F.lit(1.0) + (g_sum / span) / F.lit(100.0))
    return per_year.select(
        "ledger_id", "year",
        F.when(enough & ~has_null, value).alias("forecast"),
        F.when(~enough, "insufficient_data").when(has_null, "undefined_growth")
        .otherwise("ok").alias("status"))


# ---- categories -----------------------------------------------------------

def category_totals_by_year(ledger: DataFrame) -> DataFrame:
    """(ledger_id, year, category, total) over dated rows with a category."""
    return (dated(ledger).where(F.col("category").isNotNull())
            .groupBy("ledger_id", F.year("date").alias("year"), "category")
            .agg(money_sum().alias("total")))


def category_totals_year(ledger: DataFrame) -> DataFrame:
    """Ranked categories per ledger-year: total descending, then category."""
    totals = category_totals_by_year(ledger)
    w = Window.partitionBy("ledger_id", "year").orderBy(F.col("total").desc(), F.col("category").asc())
    return totals.withColumn("position", F.row_number().over(w).cast("int"))


def category_share_year(ledger: DataFrame) -> DataFrame:
    totals = category_totals_by_year(ledger)
    whole = F.sum("total").over(Window.partitionBy("ledger_id", "year"))
    return totals.select("ledger_id", "year", "category", "total",
                         share(F.col("total"), whole).alias("share"))


def top_of(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The largest total per key, ties to the smallest category: one
    aggregation of ``min((-total, category))``, no window."""
    keys = keys or ["ledger_id", "year"]
    best = F.min(F.struct(F.negative(F.col("total")).alias("neg"), F.col("category").alias("category")))
    return (totals.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b.category").alias("category"),
                    F.negative(F.col("_b.neg")).cast(S.MONEY).alias("total")))


def top_category(ledger: DataFrame) -> DataFrame:
    """Costliest category per ledger-year, rent included."""
    return top_of(category_totals_by_year(ledger))


def top_category_excluding_rent(ledger: DataFrame) -> DataFrame:
    """Costliest non-rent category per ledger-year with its total."""
    return top_of(category_totals_by_year(ledger.where(F.col("category") != F.lit(S.RENT))))


def tip_for(category: Column) -> Column:
    tips = F.create_map(*[F.lit(x) for kv in SAVING_TIPS.items() for x in kv])
    return F.try_element_at(tips, category)


def saving_tip(ledger: DataFrame) -> DataFrame:
    top = top_category_excluding_rent(ledger)
    has_tip = F.col("category").isin(S.TIP_CATEGORIES)
    return top.select("ledger_id", "year", "category", has_tip.alias("has_tip"),
                      F.when(has_tip, tip_for(F.col("category"))).alias("tip"))


# ---- days -------------------------------------------------------------------

def nonrent_day_sums(ledger: DataFrame) -> DataFrame:
    """(ledger_id, date, day_sum) over dated, categorized, non-rent rows."""
    return (dated(ledger).where(nonrent_categorized(F.col("category")))
            .groupBy("ledger_id", "date").agg(money_sum().alias("day_sum")))


def spike_alert(day_sums: DataFrame) -> DataFrame:
    """Mean, peak and earliest peak day per ledger-year; the alert compares
    ``peak * days > 1.5 * sum`` in decimals, so exactly 1.5x is no alert."""
    peak = F.min(F.struct(F.negative(F.col("day_sum")).alias("neg"), F.col("date").alias("date")))
    agg = day_sums.groupBy("ledger_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("day_sum").alias("s"), peak.alias("_p"))
    peak_value = F.negative(F.col("_p.neg"))
    return agg.select(
        "ledger_id", "year", F.col("days").cast("int").alias("days"),
        (F.col("s").cast("double") / F.col("days")).alias("mean"),
        peak_value.cast(S.MONEY).alias("peak"),
        F.col("_p.date").alias("peak_date"),
        (peak_value * F.col("days") * 2 > F.col("s") * 3).alias("alert"))


def daily_spike_alert(ledger: DataFrame) -> DataFrame:
    return spike_alert(nonrent_day_sums(ledger))


def day_category_pivot(ledger: DataFrame, year: int) -> DataFrame:
    """One year's day x category matrix of non-rent spending per ledger.

    Fixed columns (one per non-rent known category plus ``unlisted``) come from
    conditional sums in a single hash aggregation, so every ledger gets the same
    columns and no pass is spent discovering the pivot values.
    """
    rows = filter_year(ledger, year).where(nonrent_categorized(F.col("category")))
    known = [value for _, value in S.PIVOT_COLUMNS]
    cells = [money_sum(F.when(F.col("category") == F.lit(value), F.col("amount"))).alias(name)
             for name, value in S.PIVOT_COLUMNS]
    cells.append(money_sum(F.when(~F.col("category").isin(known), F.col("amount"))).alias("unlisted"))
    names = [name for name, _ in S.PIVOT_COLUMNS] + ["unlisted"]
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return (rows.groupBy("ledger_id", "date").agg(*cells)
            .select("ledger_id", "date", day_label(F.col("date")).alias("day_label"), *names,
                    total.cast(S.MONEY).alias("day_total")))


# ---- the annual report ------------------------------------------------------

def annual_report(ledger: DataFrame) -> DataFrame:
    """One row per ledger-year with a dated row: month count and average, top
    categories with and without rent, saving tip, daily spike and forecast.

    The ledger is scanned once, into sums per (ledger, date, category), and that
    table is checkpointed, because its three uses (months,
    categories, days) would otherwise each push their own filters into it and
    rescan the ledger. Runs the checkpoint job at call time.
    """
    shared_dir(ledger.sparkSession)
    grain = (dated(ledger).groupBy("ledger_id", "date", "category")
             .agg(F.sum("amount").alias("amount"))).checkpoint(eager=True)
    keys = ["ledger_id", "year"]

    changes = monthly_changes(monthly_series(grain))
    per_year = forecast(changes).join(monthly_average(changes), keys).withColumnRenamed(
        "average", "monthly_average").withColumnRenamed("status", "forecast_status")

    totals = category_totals_by_year(grain)
    best = F.struct(F.negative(F.col("total")).alias("neg"), F.col("category").alias("category"))
    tops = totals.groupBy(*keys).agg(
        F.min(best).alias("_t"), F.min(F.when(F.col("category") != F.lit(S.RENT), best)).alias("_n"))
    tops = tops.select(
        *keys, F.col("_t.category").alias("top_category"),
        F.negative(F.col("_t.neg")).cast(S.MONEY).alias("top_total"),
        F.col("_n.category").alias("top_nonrent"),
        F.negative(F.col("_n.neg")).cast(S.MONEY).alias("nonrent_total"))

    spikes = spike_alert(nonrent_day_sums(grain)).select(
        *keys, F.col("mean").alias("spike_mean"), F.col("peak").alias("spike_max"),
        F.col("peak_date").alias("spike_date"), F.col("alert").alias("spike_alert"))

    out = per_year.join(tops, keys, "left").join(spikes, keys, "left")
    tip = F.when(F.col("top_nonrent").isNotNull(), F.col("top_nonrent").isin(S.TIP_CATEGORIES))
    return out.select(
        "ledger_id", "year", "months", "monthly_average", "top_category", "top_total",
        "top_nonrent", "nonrent_total", tip.alias("tip"), "spike_mean", "spike_max",
        "spike_date", "spike_alert", "forecast", "forecast_status")
