"""Jobs over the stored ledger that look past one month or year: open payments, tested
forecasts, chart data and suggested categories."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import annual, learned_forecast as learned, outlook
from ledgerlake.operators.filters import filter_year
from ledgerlake.plans import DEFAULT_YEAR
from ledgerlake.plans.annual import CATEGORY_YEAR_TOTALS_SQL, MONTHLY_CHANGES_SQL
from ledgerlake.session import warehouse_dir
from ledgerlake.sources.tables import read_expenses


def payables_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month what each ledger spent, what it paid and what was still open."""
    return outlook.payables_by_month(read_expenses(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next-month forecast tested on every past month that it could have predicted."""
    return outlook.forecast_backtest(read_expenses(spark, base_dir))


def learned_forecast(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR, model: str | None = None) -> DataFrame:
    """One year's months forecast from what all ledgers' earlier histories teach.

    The learned model is written to the folder ``model`` (default: a new one in the session's
    warehouse); ``load_model`` and ``forecast_months`` forecast later months with it."""
    ledger = read_expenses(spark, base_dir)
    weights = learned.learn_forecast(ledger, year)
    learned.save_model(spark, weights, model or f"{warehouse_dir(spark)}/forecast-model-{year}-{uuid.uuid4().hex}")
    return learned.forecast_months(ledger, weights, year)


def category_suggest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested category for every expense that has none."""
    return outlook.suggest_categories(read_expenses(spark, base_dir))


def year_dashboard_export(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                          output: str | None = None) -> DataFrame:
    """Everything that the annual charts of one year draw, for all ledgers.

    The figures beside the charts (monthly average, costliest categories, saving tip,
    daily spike, forecast) are written as the Parquet table ``figures`` under ``output``
    (default: a new folder ``dashboard-<year>-...`` in the session's warehouse).
    """
    ledger = read_expenses(spark, base_dir)
    output = output or f"{warehouse_dir(spark)}/dashboard-{year}-{uuid.uuid4().hex}"
    figures = annual.annual_report(filter_year(ledger, year))
    (figures.withColumn("tip_text", annual.tip_for(F.col("top_nonrent")))
     .write.mode("errorifexists").parquet(f"{output}/figures"))
    return outlook.year_charts(ledger, year)


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

PAYABLES_SQL = """
WITH r AS (SELECT * FROM expenses WHERE date IS NOT NULL AND amount IS NOT NULL),
e AS (SELECT ledger_id, date AS day, amount AS spent, 0 AS settled FROM r
      UNION ALL SELECT ledger_id, COALESCE(payment_date, date), 0, amount FROM r WHERE is_paid),
m AS (SELECT ledger_id, year(day)::INT AS year, month(day)::INT AS month,
             SUM(spent)::DECIMAL(18,2) AS incurred, SUM(settled)::DECIMAL(18,2) AS paid
      FROM e GROUP BY ledger_id, year(day), month(day))
SELECT *, SUM(incurred - paid) OVER (PARTITION BY ledger_id ORDER BY year, month)::DECIMAL(18,2) AS open_after
FROM m
"""

FORECAST_BACKTEST_SQL = f"""
WITH c AS ({MONTHLY_CHANGES_SQL}),
f AS (SELECT ledger_id, year * 12 + month AS made,
             COUNT(*) OVER last3 AS n, COUNT(pct) OVER last3 AS defined, SUM(total) OVER last3 AS t3,
             lag(pct, 2) OVER o + lag(pct) OVER o + pct AS g3
      FROM c WINDOW o AS (PARTITION BY ledger_id, year ORDER BY month),
                    last3 AS (PARTITION BY ledger_id, year ORDER BY month ROWS 2 PRECEDING)),
p AS (SELECT c.ledger_id, c.year, c.month, c.total AS actual,
             CASE WHEN defined = 3 THEN t3::DOUBLE / 3 * (1 + g3 / 3 / 100) END AS forecast
      FROM f JOIN c ON c.ledger_id = f.ledger_id AND c.year * 12 + c.month = made + 1 WHERE n = 3)
SELECT ledger_id, year, month, forecast, actual, forecast / NULLIF(actual::DOUBLE, 0) AS ratio FROM p
"""

YEAR_2024_CHARTS_SQL = f"""
SELECT ledger_id, 'month' AS chart, month, NULL::DATE AS date, NULL::VARCHAR AS category, total, pct AS growth
FROM ({MONTHLY_CHANGES_SQL}) WHERE year = 2024
UNION ALL
SELECT ledger_id, 'category', NULL, NULL, category, total, NULL FROM ({CATEGORY_YEAR_TOTALS_SQL}) WHERE year = 2024
UNION ALL
SELECT ledger_id, 'day', NULL, date, category, COALESCE(SUM(amount), 0)::DECIMAL(18,2), NULL
FROM expenses WHERE year(date) = 2024 AND category <> 'Aluguel' GROUP BY ledger_id, date, category
"""
