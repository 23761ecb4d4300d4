"""Period report jobs over the stored ledger."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema as S
from ledgerlake.operators import filters, reports
from ledgerlake.plans import DEFAULT_MONTH, DEFAULT_YEAR
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import pages
from ledgerlake.sources.tables import read_expenses, table_state


def ledger_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored expense, all twelve columns, typed as declared."""
    return read_expenses(spark, base_dir).select(*S.EXPENSE_COLUMNS)


def filter_month(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                 year: int = DEFAULT_YEAR) -> DataFrame:
    """The expenses dated in one calendar month (all columns, all ledgers)."""
    return filters.filter_month(read_expenses(spark, base_dir), month, year)


def filter_year(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """The expenses dated in one calendar year (all columns, all ledgers)."""
    return filters.filter_year(read_expenses(spark, base_dir), year)


def exclude_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every expense except those whose category is exactly ``Aluguel`` (rent); rows
    without a category stay, for the non-rent analyses."""
    return filters.exclude_rent(read_expenses(spark, base_dir))


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, month and day of month of every expense date, the keys of all period reports."""
    return reports.date_parts(read_expenses(spark, base_dir))


def date_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every expense date as ``dd/MM/yyyy`` and ``dd/MM`` for display."""
    return reports.date_labels(read_expenses(spark, base_dir))


def money_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every amount as Brazilian money text, ``R$ 1.234,50``."""
    return reports.money_format(read_expenses(spark, base_dir))


def expense_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-line label shown when picking expenses: ``name - R$ amount - date (category)``."""
    return reports.expense_labels(read_expenses(spark, base_dir))


def monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending per ledger and calendar month over all history, labelled ``M/YYYY``."""
    return reports.monthly_totals(read_expenses(spark, base_dir))


def category_totals_all_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending and row count per ledger, month and category over all history, so
    every monthly breakdown comes from one pass."""
    return reports.category_totals_all_months(read_expenses(spark, base_dir))


def daily_totals_all_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending per ledger and calendar day, with its non-rent categorized part."""
    return reports.daily_totals_all_history(read_expenses(spark, base_dir))


def platform_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spending per calendar month across all ledgers, with active ledgers, expenses
    and the unpaid part."""
    return reports.platform_monthly_totals(read_expenses(spark, base_dir))


def category_totals_month(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                          year: int = DEFAULT_YEAR) -> DataFrame:
    """One month's spending per ledger and category; no category is its own group."""
    return reports.category_totals_month(read_expenses(spark, base_dir), month, year)


def daily_totals_month(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """One month's spending per ledger and day of month; empty days are absent."""
    return reports.daily_totals_month(read_expenses(spark, base_dir), month, year)


def category_share_month(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Each category's percentage of a ledger's month, the numbers behind the category pie."""
    return reports.category_share_month(read_expenses(spark, base_dir), month, year)


def paid_unpaid_totals(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """One month's spending per ledger split into paid and still unpaid."""
    return reports.paid_unpaid_totals(read_expenses(spark, base_dir), month, year)


def period_summary(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                   year: int = DEFAULT_YEAR, output: str | None = None) -> DataFrame:
    """The month's count and total for every ledger.

    The month's statement and its category and day totals are written as Parquet tables
    ``statement``, ``category_totals`` and ``day_totals`` under ``output`` (default: a
    new folder ``period-<year>-<month>-...`` in the session's warehouse).
    """
    ledger = read_expenses(spark, base_dir)
    output = output or f"{warehouse_dir(spark)}/period-{year}-{month:02d}-{uuid.uuid4().hex}"
    reports.write_period_details(ledger, month, year, output)
    return reports.period_totals(ledger, month, year)


def period_statement(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """One month's expenses per ledger, newest first, with display dates: the statement."""
    return reports.period_statement(read_expenses(spark, base_dir), month, year)


def distinct_names(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """A month's distinct expense names per ledger, most recent first, as offered for editing."""
    return reports.distinct_names(read_expenses(spark, base_dir), month, year)


def expenses_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The position of every expense in its ledger, newest first, the order all lists use."""
    return reports.expenses_newest_first(read_expenses(spark, base_dir))


def newest_expenses_page(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """The first page of every ledger's expense list, read from lists that are stored in
    their order once for each state of the ledger."""
    root = f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/expense_lists"
    return pages.first_pages(pages.store_pages(
        read_expenses(spark, base_dir), root, table_state(spark, base_dir, "expenses")))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

MONEY_TEXT_SQL = (
    "CASE WHEN {a} IS NULL THEN NULL ELSE 'R$ ' || CASE WHEN {a} < 0 THEN '-' ELSE '' END"
    " || replace(format('{{:,}}', floor(abs({a}))::BIGINT), ',', '.')"
    " || ',' || lpad(((abs({a}) * 100) % 100)::BIGINT::VARCHAR, 2, '0') END")

LEDGER_COLUMNS_SQL = ("id, ledger_id, name, amount, date, category, notes, is_paid, payment_date, "
                      "attachment_name, attachment_type, attachment_data")

LEDGER_SCAN_SQL = f"SELECT {LEDGER_COLUMNS_SQL} FROM expenses"

MARCH_2024_ROWS_SQL = f"""
SELECT {LEDGER_COLUMNS_SQL} FROM expenses
WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
"""

YEAR_2023_ROWS_SQL = f"""
SELECT {LEDGER_COLUMNS_SQL} FROM expenses
WHERE date >= DATE '2023-01-01' AND date < DATE '2024-01-01'
"""

NON_RENT_ROWS_SQL = f"SELECT {LEDGER_COLUMNS_SQL} FROM expenses WHERE category IS DISTINCT FROM 'Aluguel'"

DATE_PARTS_SQL = """
SELECT id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day FROM expenses
"""

DATE_LABELS_SQL = """
SELECT id, strftime(date, '%d/%m/%Y') AS full, strftime(date, '%d/%m') AS short FROM expenses
"""

MONEY_TEXT_PER_EXPENSE_SQL = f"SELECT id, {MONEY_TEXT_SQL.format(a='amount')} AS text FROM expenses"

EXPENSE_LABEL_SQL = f"""
SELECT id,
  name || ' - ' || {MONEY_TEXT_SQL.format(a='amount')} || ' - ' || strftime(date, '%d/%m/%Y')
  || CASE WHEN category IS NULL THEN '' ELSE ' (' || category || ')' END AS label
FROM expenses
"""

MONTHLY_TOTALS_SQL = """
SELECT ledger_id, year(date)::INT AS year, month(date)::INT AS month,
       month(date)::VARCHAR || '/' || year(date)::VARCHAR AS label,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date IS NOT NULL
GROUP BY ledger_id, year(date), month(date)
"""

CATEGORY_TOTALS_ALL_MONTHS_SQL = """
SELECT ledger_id, year(date)::INT AS year, month(date)::INT AS month, category,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total, COUNT(*)::BIGINT AS rows
FROM expenses WHERE date IS NOT NULL
GROUP BY ledger_id, year(date), month(date), category
"""

DAILY_TOTALS_ALL_HISTORY_SQL = """
SELECT ledger_id, date, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total,
       COALESCE(SUM(amount) FILTER (WHERE category IS NOT NULL AND category <> 'Aluguel'), 0)::DECIMAL(18,2)
         AS nonrent_total,
       COUNT(*)::BIGINT AS rows
FROM expenses WHERE date IS NOT NULL
GROUP BY ledger_id, date
"""

PLATFORM_MONTHLY_TOTALS_SQL = """
SELECT year(date)::INT AS year, month(date)::INT AS month,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total,
       COUNT(DISTINCT ledger_id)::BIGINT AS ledgers, COUNT(*)::BIGINT AS expenses,
       COALESCE(SUM(amount) FILTER (WHERE NOT is_paid), 0)::DECIMAL(18,2) AS unpaid_total
FROM expenses WHERE date IS NOT NULL
GROUP BY year(date), month(date)
"""

MARCH_2024_CATEGORY_TOTALS_SQL = """
SELECT ledger_id, category, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
GROUP BY ledger_id, category
"""

MARCH_2024_DAILY_TOTALS_SQL = """
SELECT ledger_id, day(date)::INT AS day, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM expenses WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
GROUP BY ledger_id, day(date)
"""

MARCH_2024_CATEGORY_SHARE_SQL = f"""
WITH t AS ({MARCH_2024_CATEGORY_TOTALS_SQL})
SELECT ledger_id, category, total,
       CASE WHEN SUM(total) OVER (PARTITION BY ledger_id) = 0 THEN NULL
            ELSE 100.0 * total::DOUBLE / (SUM(total) OVER (PARTITION BY ledger_id))::DOUBLE END AS share
FROM t
"""

MARCH_2024_PAID_UNPAID_SQL = """
SELECT ledger_id,
       COALESCE(SUM(amount) FILTER (WHERE is_paid), 0)::DECIMAL(18,2) AS paid_total,
       COALESCE(SUM(amount) FILTER (WHERE NOT is_paid), 0)::DECIMAL(18,2) AS unpaid_total,
       COUNT(*) FILTER (WHERE NOT is_paid)::BIGINT AS unpaid_count
FROM expenses WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
GROUP BY ledger_id
"""

MARCH_2024_SUMMARY_SQL = f"""
WITH s AS (
  SELECT ledger_id,
         COUNT(*) FILTER (WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01')::BIGINT AS expense_count,
         COALESCE(SUM(amount) FILTER (WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'), 0)
           ::DECIMAL(18,2) AS total
  FROM expenses GROUP BY ledger_id)
SELECT ledger_id, expense_count, total, {MONEY_TEXT_SQL.format(a='total')} AS total_text FROM s
"""

MARCH_2024_STATEMENT_SQL = """
SELECT ledger_id, id, (row_number() OVER (PARTITION BY ledger_id ORDER BY date DESC, id ASC))::INT AS position,
       name, amount, category, strftime(date, '%d/%m/%Y') AS date_text, is_paid,
       strftime(payment_date, '%d/%m/%Y') AS payment_text, notes
FROM expenses WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
"""

MARCH_2024_DISTINCT_NAMES_SQL = """
WITH n AS (
  SELECT ledger_id, name, MAX(date) AS last_date FROM expenses
  WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01' AND name IS NOT NULL
  GROUP BY ledger_id, name)
SELECT ledger_id, name, last_date,
       (row_number() OVER (PARTITION BY ledger_id ORDER BY last_date DESC, name ASC))::INT AS position
FROM n
"""

FIRST_PAGES_SQL = """
SELECT * FROM (
  SELECT ledger_id, id, date, name, amount, category, is_paid,
         (row_number() OVER (PARTITION BY ledger_id ORDER BY date DESC NULLS LAST, id ASC))::BIGINT AS position
  FROM expenses)
WHERE position <= 20
"""

NEWEST_FIRST_POSITIONS_SQL = """
SELECT ledger_id, id, date,
       (row_number() OVER (PARTITION BY ledger_id ORDER BY date DESC NULLS LAST, id ASC))::BIGINT AS position
FROM expenses
"""
