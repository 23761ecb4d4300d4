"""Annual analysis jobs over the stored ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import annual
from ledgerlake.operators.filters import filter_year
from ledgerlake.plans import DEFAULT_YEAR
from ledgerlake.sources.tables import read_expenses


def _expenses(spark: SparkSession, base_dir: str, year: int | None) -> DataFrame:
    """All expenses, or only those of one year."""
    ledger = read_expenses(spark, base_dir)
    return ledger if year is None else filter_year(ledger, year)


def monthly_totals_year(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's spending per ledger and month, rent included: the annual bar chart."""
    return annual.monthly_totals_year(read_expenses(spark, base_dir), year)


def monthly_average(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Average monthly spending per ledger-year over the months that have expenses."""
    return annual.monthly_average(annual.monthly_series(_expenses(spark, base_dir, year)))


def monthly_pct_change(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Each month's total and its percent change against the previous month with
    expenses in the same year."""
    changes = annual.monthly_changes(annual.monthly_series(_expenses(spark, base_dir, year)))
    return changes.select("ledger_id", "year", "month", "total", "pct")


def monthly_value_change(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Each month's change in reais against the previous month with expenses, with
    its direction and size."""
    changes = annual.monthly_changes(annual.monthly_series(_expenses(spark, base_dir, year)))
    return annual.monthly_value_change(changes)


def percent_format(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Each month's percent change as text with two decimals, ``25.00%``."""
    return annual.monthly_percent_text(annual.monthly_series(_expenses(spark, base_dir, year)))


def next_month_forecast(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Forecast of the month after each ledger-year's last month with expenses, from the
    last three months and their growth, with a status."""
    changes = annual.monthly_changes(annual.monthly_series(_expenses(spark, base_dir, year)))
    return annual.forecast(changes)


def category_totals_year(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Categories per ledger-year ranked by spending, rent included."""
    return annual.category_totals_year(_expenses(spark, base_dir, year))


def category_share_year(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Each category's percentage of a ledger-year's categorized spending: the annual pie."""
    return annual.category_share_year(_expenses(spark, base_dir, year))


def top_category(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The costliest category per ledger-year, rent included."""
    return annual.top_category(_expenses(spark, base_dir, year))


def top_category_excluding_rent(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The costliest non-rent category per ledger-year, with its total."""
    return annual.top_category_excluding_rent(_expenses(spark, base_dir, year))


def saving_tip(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """A saving tip for ledger-years whose costliest non-rent category is water, power or
    internet."""
    return annual.saving_tip(_expenses(spark, base_dir, year))


def saving_tip_text(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The text of the saving tip for each ledger-year's costliest non-rent category."""
    return annual.saving_tip(_expenses(spark, base_dir, year)).select("ledger_id", "year", "category", "tip")


def daily_spike_alert(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """Ledger-years whose costliest non-rent day exceeds 1.5 times the mean such day, with
    that day."""
    return annual.daily_spike_alert(_expenses(spark, base_dir, year))


def day_category_pivot(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's day x category matrix of non-rent spending per ledger: the stacked daily
    chart."""
    return annual.day_category_pivot(read_expenses(spark, base_dir), year)


def annual_report(spark: SparkSession, base_dir: str, year: int | None = None) -> DataFrame:
    """The whole annual analysis, one row per ledger-year."""
    return annual.annual_report(_expenses(spark, base_dir, year))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

MONTHLY_SERIES_SQL = """
SELECT ledger_id, year(date)::INT AS year, month(date)::INT AS month,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date IS NOT NULL GROUP BY ledger_id, year(date), month(date)
"""

MONTHLY_CHANGES_SQL = f"""
WITH m AS ({MONTHLY_SERIES_SQL}),
l AS (SELECT *, lag(total) OVER (PARTITION BY ledger_id, year ORDER BY month) AS prev FROM m)
SELECT ledger_id, year, month, total,
       CASE WHEN prev IS NULL THEN 0.0
            WHEN prev = 0 AND total = 0 THEN 0.0
            WHEN prev = 0 THEN NULL
            ELSE (total::DOUBLE / prev::DOUBLE - 1.0) * 100.0 END AS pct,
       COALESCE(total - prev, 0)::DECIMAL(18,2) AS change
FROM l
"""

YEAR_2024_MONTHLY_TOTALS_SQL = """
SELECT ledger_id, month(date)::INT AS month, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date >= DATE '2024-01-01' AND date < DATE '2025-01-01'
GROUP BY ledger_id, month(date)
"""

MONTHLY_AVERAGE_SQL = f"""
WITH m AS ({MONTHLY_SERIES_SQL})
SELECT ledger_id, year, COUNT(*)::INT AS months, SUM(total)::DOUBLE / COUNT(*) AS average
FROM m GROUP BY ledger_id, year
"""

MONTHLY_PCT_CHANGE_SQL = f"SELECT ledger_id, year, month, total, pct FROM ({MONTHLY_CHANGES_SQL})"

MONTHLY_VALUE_CHANGE_SQL = f"""
SELECT ledger_id, year, month, change,
       CASE WHEN change > 0 THEN 'increase' WHEN change < 0 THEN 'decrease' ELSE 'unchanged' END AS direction,
       abs(change)::DECIMAL(18,2) AS size
FROM ({MONTHLY_CHANGES_SQL})
"""

# Hundredths of a percent from whole cents, halves away from zero.
PERCENT_TEXT_SQL = f"""
WITH m AS ({MONTHLY_SERIES_SQL}),
l AS (SELECT ledger_id, year, month, (total * 100)::HUGEINT AS t,
             (lag(total) OVER (PARTITION BY ledger_id, year ORDER BY month) * 100)::HUGEINT AS p FROM m),
h AS (SELECT *, CASE WHEN p IS NULL OR (p = 0 AND t = 0) THEN 0
                     WHEN p <> 0 THEN (20000 * abs(t - p) + abs(p)) // (2 * abs(p)) END AS h FROM l)
SELECT ledger_id, year, month,
       CASE WHEN h > 0 AND (t < p) = (p > 0) THEN '-' ELSE '' END
       || (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0') || '%' AS pct_text
FROM h
"""

FORECAST_SQL = f"""
WITH c AS ({MONTHLY_CHANGES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY ledger_id, year ORDER BY month DESC) AS rn,
             COUNT(*) OVER (PARTITION BY ledger_id, year) AS n FROM c),
g AS (SELECT ledger_id, year, MAX(n) AS n,
             SUM(total) FILTER (WHERE rn <= 3) AS t3,
             MAX(pct) FILTER (WHERE rn = 3) AS g_old, MAX(pct) FILTER (WHERE rn = 2) AS g_mid,
             MAX(pct) FILTER (WHERE rn = 1) AS g_new,
             COUNT(*) FILTER (WHERE rn <= 3 AND pct IS NULL) AS nulls
      FROM r GROUP BY ledger_id, year)
SELECT ledger_id, year,
       CASE WHEN n < 3 OR nulls > 0 THEN NULL
            ELSE (t3::DOUBLE / 3) * (1.0 + (((0.0 + g_old) + g_mid) + g_new) / 3 / 100.0) END AS forecast,
       CASE WHEN n < 3 THEN 'insufficient_data' WHEN nulls > 0 THEN 'undefined_growth' ELSE 'ok' END AS status
FROM g
"""

CATEGORY_YEAR_TOTALS_SQL = """
SELECT ledger_id, year(date)::INT AS year, category, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL
GROUP BY ledger_id, year(date), category
"""

CATEGORY_YEAR_RANKS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY ledger_id, year ORDER BY total DESC, category ASC))::INT AS position
FROM ({CATEGORY_YEAR_TOTALS_SQL})
"""

CATEGORY_YEAR_SHARE_SQL = f"""
SELECT ledger_id, year, category, total,
       CASE WHEN SUM(total) OVER (PARTITION BY ledger_id, year) = 0 THEN NULL
            ELSE 100.0 * total::DOUBLE / (SUM(total) OVER (PARTITION BY ledger_id, year))::DOUBLE END AS share
FROM ({CATEGORY_YEAR_TOTALS_SQL})
"""

TOP_CATEGORY_SQL = f"""
SELECT ledger_id, year, category, total FROM ({CATEGORY_YEAR_RANKS_SQL}) WHERE position = 1
"""

NONRENT_CATEGORY_YEAR_TOTALS_SQL = """
SELECT ledger_id, year(date)::INT AS year, category, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL AND category <> 'Aluguel'
GROUP BY ledger_id, year(date), category
"""

TOP_NONRENT_CATEGORY_SQL = f"""
SELECT ledger_id, year, category, total FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, year ORDER BY total DESC, category ASC) AS rn
  FROM ({NONRENT_CATEGORY_YEAR_TOTALS_SQL})) WHERE rn = 1
"""

SAVING_TIP_TEXT_SQL = f"""
SELECT ledger_id, year, category, CASE category
  WHEN 'Energia' THEN 'Para reduzir o consumo de energia, tente desligar dispositivos quando não estiverem em uso ou investir em aparelhos mais eficientes.'
  WHEN 'Água' THEN 'Considere o uso de redutores de fluxo em torneiras e chuveiros para economizar água.'
  WHEN 'Internet' THEN 'Verifique se está pagando por uma velocidade de internet que realmente precisa. Em alguns casos, planos mais baratos podem atender suas necessidades.'
  END AS tip
FROM ({TOP_NONRENT_CATEGORY_SQL})
"""

NONRENT_DAY_SUMS_SQL = """
SELECT ledger_id, date, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS day_sum
FROM expenses WHERE date IS NOT NULL AND category IS NOT NULL AND category <> 'Aluguel'
GROUP BY ledger_id, date
"""

DAILY_SPIKE_SQL = f"""
WITH d AS ({NONRENT_DAY_SUMS_SQL}),
y AS (SELECT ledger_id, year(date)::INT AS year, COUNT(*) AS days, SUM(day_sum) AS s, MAX(day_sum) AS peak
      FROM d GROUP BY ledger_id, year(date))
SELECT y.ledger_id, y.year, y.days::INT AS days, y.s::DOUBLE / y.days AS mean, y.peak::DECIMAL(18,2) AS peak,
       (SELECT MIN(d.date) FROM d WHERE d.ledger_id = y.ledger_id AND year(d.date) = y.year
          AND d.day_sum = y.peak) AS peak_date,
       y.peak * y.days * 2 > y.s * 3 AS alert
FROM y
"""

YEAR_2024_DAY_CATEGORY_SQL = """
SELECT ledger_id, date, strftime(date, '%d/%m') AS day_label,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Água'), 0)::DECIMAL(18,2) AS agua,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Energia'), 0)::DECIMAL(18,2) AS energia,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Internet'), 0)::DECIMAL(18,2) AS internet,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Alimentação'), 0)::DECIMAL(18,2) AS alimentacao,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Transporte'), 0)::DECIMAL(18,2) AS transporte,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Saúde'), 0)::DECIMAL(18,2) AS saude,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Educação'), 0)::DECIMAL(18,2) AS educacao,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Lazer'), 0)::DECIMAL(18,2) AS lazer,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Roupas'), 0)::DECIMAL(18,2) AS roupas,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Trabalho'), 0)::DECIMAL(18,2) AS trabalho,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Viagem'), 0)::DECIMAL(18,2) AS viagem,
  COALESCE(SUM(amount) FILTER (WHERE category = 'Outros'), 0)::DECIMAL(18,2) AS outros,
  COALESCE(SUM(amount) FILTER (WHERE category NOT IN ('Água', 'Energia', 'Internet', 'Alimentação',
    'Transporte', 'Saúde', 'Educação', 'Lazer', 'Roupas', 'Trabalho', 'Viagem', 'Outros')), 0)
    ::DECIMAL(18,2) AS unlisted,
  COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS day_total
FROM expenses
WHERE date >= DATE '2024-01-01' AND date < DATE '2025-01-01' AND category IS NOT NULL AND category <> 'Aluguel'
GROUP BY ledger_id, date
"""

ANNUAL_REPORT_SQL = f"""
WITH a AS ({MONTHLY_AVERAGE_SQL}), t AS ({TOP_CATEGORY_SQL}), n AS ({TOP_NONRENT_CATEGORY_SQL}),
s AS ({DAILY_SPIKE_SQL}), f AS ({FORECAST_SQL})
SELECT a.ledger_id, a.year, a.months, a.average AS monthly_average,
       t.category AS top_category, t.total AS top_total, n.category AS top_nonrent, n.total AS nonrent_total,
       CASE WHEN n.category IS NULL THEN NULL ELSE n.category IN ('Energia', 'Água', 'Internet') END AS tip,
       s.mean AS spike_mean, s.peak AS spike_max, s.peak_date AS spike_date, s.alert AS spike_alert,
       f.forecast, f.status AS forecast_status
FROM a LEFT JOIN t USING (ledger_id, year) LEFT JOIN n USING (ledger_id, year)
LEFT JOIN s USING (ledger_id, year) LEFT JOIN f USING (ledger_id, year)
"""
