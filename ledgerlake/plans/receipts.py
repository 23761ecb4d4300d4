"""Receipt folder jobs. The folder listing arrives as a table in Spark's
binaryFile schema (``sources.receipts.read_receipt_folder`` reads a real folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema as S
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import receipts, versions
from ledgerlake.sources.tables import read_expenses, read_table


def receipt_folder_ingest(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Attach the newest supported receipt per expense as a new ledger version (files
    left unattached committed beside it); returns the new ledger."""
    ledger = read_expenses(spark, base_dir)
    files = read_table(spark, base_dir, "receipt_files")
    root = f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/ledger_with_receipts"
    report = receipts.receipt_outcomes(ledger, files)
    written = versions.commit_next(
        receipts.attach_receipts(ledger, files), root,
        side={"unattached": report.where(report.outcome.isin("unsupported", "no_expense"))})
    return written.select(*S.EXPENSE_COLUMNS)


def receipt_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each receipt file's outcome: attached, superseded, unsupported or no expense."""
    ledger = read_expenses(spark, base_dir)
    files = read_table(spark, base_dir, "receipt_files")
    return receipts.receipt_outcomes(ledger, files)


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

RECEIPT_FILES_SQL = r"""
WITH f AS (
  SELECT path, modificationTime, content,
         TRY_CAST(regexp_extract(path, '([^/]*)/([^/]*)/([^/]*)$', 1) AS BIGINT) AS ledger_id,
         regexp_extract(path, '([^/]*)/([^/]*)/([^/]*)$', 2) AS id,
         regexp_extract(path, '([^/]*)/([^/]*)/([^/]*)$', 3) AS file_name
  FROM receipt_files),
g AS (SELECT *, CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) END
                  AS ext FROM f)
SELECT *, CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png'
                   WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' END AS mime
FROM g
"""

WINNING_RECEIPTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY modificationTime DESC, path ASC) AS rn
  FROM ({RECEIPT_FILES_SQL}) WHERE mime IS NOT NULL) WHERE rn = 1
"""

LEDGER_WITH_RECEIPTS_SQL = f"""
SELECT x.id, x.ledger_id, x.name, x.amount, x.date, x.category, x.notes, x.is_paid, x.payment_date,
       CASE WHEN w.path IS NULL THEN x.attachment_name ELSE w.file_name END AS attachment_name,
       CASE WHEN w.path IS NULL THEN x.attachment_type ELSE w.mime END AS attachment_type,
       CASE WHEN w.path IS NULL THEN x.attachment_data ELSE w.content END AS attachment_data
FROM expenses x LEFT JOIN ({WINNING_RECEIPTS_SQL}) w ON w.ledger_id = x.ledger_id AND w.id = x.id
"""

RECEIPT_OUTCOMES_SQL = f"""
WITH f AS ({RECEIPT_FILES_SQL}), w AS ({WINNING_RECEIPTS_SQL})
SELECT f.path, f.ledger_id, f.id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM expenses x WHERE x.ledger_id = f.ledger_id AND x.id = f.id) THEN 'no_expense'
       WHEN f.mime IS NULL THEN 'unsupported'
       WHEN f.path <> (SELECT w.path FROM w WHERE w.ledger_id = f.ledger_id AND w.id = f.id) THEN 'superseded'
       ELSE 'attached' END AS outcome
FROM f
"""
