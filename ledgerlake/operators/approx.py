"""Cheap estimates for very large ledgers.

Both use mergeable sketches, so each task summarises its share of a ledger-year
and only the small sketches are shuffled; a ledger with a third of all rows costs
no more per task than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators.reports import dated, money_sum

# log2 of the HLL sketch's bucket count: about 0.8% standard error.
HLL_LG_K = 14
# Counts estimated up to this are counted exactly; it leaves a margin over the 100
# names that must be exact.
EXACT_UP_TO = 120
# percentile_approx accuracy: rank error at most 1/accuracy of the day count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_names(ledger: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ledger-year with dated rows: distinct names (exact text compare) and the
    exact row count. Names are estimated where there are many and counted where there
    are few."""
    keys = ["ledger_id", "year"]
    rows = dated(ledger).select("ledger_id", F.year("date").alias("year"), "name")
    # A sketch ignores empty strings, so every name gets a character in front.
    named = F.concat(F.lit("="), F.col("name"))
    estimates = rows.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(named, lg_k)).cast("double").alias("names"),
        F.count(F.lit(1)).alias("rows"))
    few = estimates.where(F.col("names") <= EXACT_UP_TO).select(*keys)
    exact = (rows.join(few, keys, "left_semi").groupBy(*keys)
             .agg(F.count_distinct("name").cast("double").alias("exact")))
    return estimates.join(exact, keys, "left").select(
        *keys, F.coalesce("exact", "names").alias("names"), "rows")


def approx_daily_spend_quantiles(ledger: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ledger-year: the number of days with expenses and the approximate
    median and 90th percentile of the day totals (each an actual day total)."""
    days = (dated(ledger).groupBy("ledger_id", "date").agg(money_sum().alias("day_total")))
    q = F.percentile_approx("day_total", [0.5, 0.9], accuracy)
    return (days.groupBy("ledger_id", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("ledger_id", "year", "days", F.col("_q")[0].cast(S.MONEY).alias("median"),
                    F.col("_q")[1].cast(S.MONEY).alias("p90")))
