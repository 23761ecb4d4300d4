"""Data-quality, attachment and estimate jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import approx, attachments, quality
from ledgerlake.plans import DEFAULT_MONTH, DEFAULT_YEAR
from ledgerlake.sources.tables import read_expenses, read_table


def ledger_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger, the stored rows breaking each field rule: a data-quality report."""
    return quality.ledger_quality_audit(read_expenses(spark, base_dir))


def category_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored category with its resolved value, whether it is known, its list
    position and its row count."""
    return quality.category_resolve(read_expenses(spark, base_dir))


def repeated_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of expenses entered more than once (same ledger, name, amount, date and
    category) with their ids."""
    return quality.repeated_expenses(read_expenses(spark, base_dir))


def retried_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert submissions delivered more than once, with how often and in which batches."""
    return quality.retried_requests(read_table(spark, base_dir, "expense_inserts"))


def attachment_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every expense's attachment state (none, image, pdf, unsupported, invalid type)
    and size."""
    return attachments.attachment_classify(read_expenses(spark, base_dir))


def attachment_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger and attachment state, the expenses and their total bytes."""
    return attachments.attachment_state_counts(read_expenses(spark, base_dir))


def attachment_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored PDF receipt as a download data URI with its file name."""
    return attachments.attachment_export(read_expenses(spark, base_dir))


def receipt_gallery_export(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH,
                           year: int = DEFAULT_YEAR) -> DataFrame:
    """One month's expenses with attachment state and a download link per PDF."""
    return attachments.receipt_gallery(read_expenses(spark, base_dir), month, year)


def approx_distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct expense names per ledger-year, cheap on very large ledgers."""
    return approx.approx_distinct_names(read_expenses(spark, base_dir))


def approx_daily_spend_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of day totals per ledger-year."""
    return approx.approx_daily_spend_quantiles(read_expenses(spark, base_dir))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

ATTACHMENT_STATE_SQL = """
CASE WHEN attachment_data IS NULL OR octet_length(attachment_data) = 0 THEN 'none'
     WHEN attachment_type IS NULL THEN 'invalid_type'
     WHEN contains(attachment_type, 'image') THEN 'image'
     WHEN contains(attachment_type, 'pdf') THEN 'pdf'
     ELSE 'unsupported' END
"""

QUALITY_AUDIT_SQL = """
SELECT ledger_id, COUNT(*)::BIGINT AS rows,
  count_if(amount IS NULL)::BIGINT AS null_amount,
  count_if(date IS NULL)::BIGINT AS null_date,
  count_if(category IS NULL)::BIGINT AS null_category,
  count_if(category IS NOT NULL AND category NOT IN ('Água', 'Energia', 'Aluguel', 'Internet', 'Alimentação',
    'Transporte', 'Saúde', 'Educação', 'Lazer', 'Roupas', 'Trabalho', 'Viagem', 'Outros'))::BIGINT
    AS unknown_category,
  count_if(amount = 0)::BIGINT AS zero_amount,
  count_if(name IS NULL OR name = '')::BIGINT AS empty_name,
  count_if(is_paid AND payment_date IS NULL)::BIGINT AS paid_no_date,
  count_if(NOT is_paid AND payment_date IS NOT NULL)::BIGINT AS unpaid_with_date
FROM expenses GROUP BY ledger_id
"""

CATEGORY_RESOLVE_SQL = """
WITH c AS (SELECT category, COUNT(*)::BIGINT AS rows FROM expenses GROUP BY category),
k AS (SELECT ['Água', 'Energia', 'Aluguel', 'Internet', 'Alimentação', 'Transporte', 'Saúde', 'Educação',
              'Lazer', 'Roupas', 'Trabalho', 'Viagem', 'Outros'] AS known)
SELECT category, COALESCE(category, 'Outros') AS resolved,
       list_position(known, COALESCE(category, 'Outros')) IS NOT NULL AS is_known,
       COALESCE(list_position(known, COALESCE(category, 'Outros')) - 1, 13)::INT AS position, rows
FROM c, k
"""

REPEATED_EXPENSES_SQL = """
SELECT ledger_id, name, amount, date, category, COUNT(*)::BIGINT AS copies,
       list_sort(list(id)) AS ids, MIN(id) AS first_id
FROM expenses GROUP BY ledger_id, name, amount, date, category HAVING COUNT(*) >= 2
"""

RETRIED_REQUESTS_SQL = """
SELECT ledger_id, request_id, COUNT(*)::BIGINT AS deliveries, COUNT(DISTINCT batch_id)::BIGINT AS batches,
       MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch
FROM expense_inserts GROUP BY ledger_id, request_id HAVING COUNT(*) >= 2
"""

ATTACHMENT_CLASSIFY_SQL = f"""
SELECT id, ledger_id, {ATTACHMENT_STATE_SQL} AS state,
       COALESCE(octet_length(attachment_data), 0)::BIGINT AS bytes
FROM expenses
"""

ATTACHMENT_STATE_COUNTS_SQL = f"""
SELECT ledger_id, {ATTACHMENT_STATE_SQL} AS state, COUNT(*)::BIGINT AS expenses,
       COALESCE(SUM(octet_length(attachment_data)), 0)::BIGINT AS bytes
FROM expenses GROUP BY ALL
"""

PDF_EXPORT_SQL = f"""
SELECT id, ledger_id, COALESCE(attachment_name, 'Anexo') AS file_name,
       'data:application/octet-stream;base64,' || base64(attachment_data) AS data_uri
FROM expenses WHERE {ATTACHMENT_STATE_SQL} = 'pdf'
"""

MARCH_2024_GALLERY_SQL = f"""
SELECT ledger_id, id, {ATTACHMENT_STATE_SQL} AS state,
       CASE WHEN {ATTACHMENT_STATE_SQL} = 'pdf' THEN COALESCE(attachment_name, 'Anexo') END AS file_name,
       CASE WHEN {ATTACHMENT_STATE_SQL} = 'pdf'
            THEN 'data:application/octet-stream;base64,' || base64(attachment_data) END AS data_uri
FROM expenses WHERE date >= DATE '2024-03-01' AND date < DATE '2024-04-01'
"""
