"""Next month's spending, forecast from what the histories of all ledgers teach.

Monthly totals are skewed, so everything is in logarithms. Linear regression learns how a
month follows from the ledger's last month, its usual month, its number of expenses and the
length of its history. A ledger with a single month of history is pulled towards what
ledgers like it spend. Learning takes one aggregation: the sums of products that least
squares needs, whatever the number of ledgers.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.reports import dated, money_sum

FEATURES = ["one", "last", "usual", "often", "new"]
_CAUTION = 1.0  # added to the squares, so that few or equal histories have a solution too
_MOST = 36.0    # logarithm of more than any total can be


def _histories(ledger: DataFrame) -> DataFrame:
    """Each ledger's months with expenses: ``month`` (counted from year 0), ``total``, what
    is known of the ledger at the month's end, and the ``next`` month with expenses."""
    months = (dated(ledger).groupBy("ledger_id", (F.year("date") * 12 + F.month("date") - 1).alias("month"))
              .agg(money_sum().alias("total"), F.count(F.lit(1)).alias("expenses"))
              .withColumn("log", F.log1p(F.greatest(F.col("total").cast("double"), F.lit(0.0)))))
    in_order = Window.partitionBy("ledger_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "ledger_id", "month", F.lit(1.0).alias("one"), F.col("log").alias("last"), F.avg("log").over(so_far).alias("usual"),
        F.log(F.avg("expenses").over(so_far)).alias("often"), (1.0 / F.count(F.lit(1)).over(so_far)).alias("new"),
        F.lead(F.struct("month", "total", "log")).over(in_order).alias("next"))


def learn_forecast(ledger: DataFrame, year: int) -> dict[str, float]:
    """A weight for each feature, learned from the expenses of all ledgers before ``year``."""
    known = _histories(ledger.where(F.year("date") < year)).where("next.month = month + 1")
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    sums = known.agg(*[F.sum(F.col(FEATURES[a]) * F.col(FEATURES[b])) for a, b in pairs],
                     *[F.sum(F.col(name) * F.col("next.log")) for name in FEATURES]).first()
    values = np.array([value or 0.0 for value in sums])
    squares = np.zeros((len(FEATURES), len(FEATURES)))
    for (a, b), value in zip(pairs, values[:len(pairs)], strict=True):
        squares[a, b] = squares[b, a] = value
    # Without evidence, the next month is a usual one.
    prior = np.array([float(name == "usual") for name in FEATURES])
    weights = np.linalg.solve(squares + _CAUTION * np.eye(len(FEATURES)), values[len(pairs):] + _CAUTION * prior)
    return dict(zip(FEATURES, weights.tolist(), strict=True))


def save_model(spark: SparkSession, weights: dict[str, float], path: str) -> None:
    """Write a learned model to a new folder."""
    spark.createDataFrame(list(weights.items()), "feature string, weight double").write.parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, float]:
    return dict(spark.read.parquet(path).select("feature", "weight").collect())  # one row per feature


def forecast_months(ledger: DataFrame, weights: dict[str, float], year: int) -> DataFrame:
    """``forecast`` and ``actual`` for every month of ``year`` that follows a month with
    expenses. Only expenses before a month enter its forecast; ``actual`` is NULL if the
    month has none itself."""
    month: Column = F.col("month") + 1
    log = sum((F.col(name) * weight for name, weight in weights.items()), F.lit(0.0))
    return (_histories(ledger).where(F.floor(month / 12) == year)
            .select("ledger_id", F.lit(year).alias("year"), (month % 12 + 1).cast("int").alias("month"),
                    F.expm1(F.least(F.greatest(log, F.lit(0.0)), F.lit(_MOST))).alias("forecast"),
                    F.when(F.col("next.month") == month, F.col("next.total")).alias("actual")))
