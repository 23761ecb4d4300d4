"""Jobs that keep the stored data in order: repairs, running monthly totals, an archive of
receipts, and the erasure of one household."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schema as S
from ledgerlake.operators import repair, upkeep
from ledgerlake.operators.households import OUTER_SPACE
from ledgerlake.plans.changes import ACCEPTED_SUBMISSIONS_SQL, CATEGORY_TOKENS_SQL, DISTINCT_EDITS_SQL
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import archive, erasure, versions
from ledgerlake.sources.tables import read_expenses, read_table, table_state

_CHANGED_TABLES = ["expenses", "expense_inserts", "expense_edits", "expense_deletes"]


def _folder(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/{name}"


def ledger_repair(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Repair the ledger's categories, payment dates and receipt types as a new version;
    returns every expense with the names of its repaired columns."""
    repaired = repair.repair_ledger(read_expenses(spark, base_dir))
    versions.commit_next(repaired, _folder(spark, warehouse, "repaired_ledger"))
    return repaired


def monthly_totals_upkeep(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store every ledger's monthly totals, bring them up to date with all pending changes,
    and list the months that changed.

    The folder in ``warehouse`` belongs to these input tables: running the job again finds
    the changes applied and alters nothing."""
    ledger, inserts, edits, deletes = (read_table(spark, base_dir, name) for name in _CHANGED_TABLES)
    states = "".join(table_state(spark, base_dir, name) for name in _CHANGED_TABLES)
    root = _folder(spark, warehouse, f"monthly-totals-{hashlib.sha256(states.encode()).hexdigest()[:16]}")
    before = versions.write_once(upkeep.monthly_totals(ledger), root, "stored")
    differences = upkeep.month_differences(ledger, inserts, edits, deletes)
    after = versions.write_once(upkeep.apply_differences(before, differences), root, "changed")
    return upkeep.changed_months(before, after)


def receipt_archive(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Archive every receipt once per distinct content, write the ledger with references to
    them, and list the contents with how many expenses and files hold each."""
    files = read_table(spark, base_dir, "receipt_files")
    return archive.archive_receipts(read_expenses(spark, base_dir), files, _folder(spark, warehouse, "receipt_archive"))[0]


def ledger_erase(spark: SparkSession, base_dir: str, ledger_id: int = 7_000_000_000, warehouse: str | None = None) -> DataFrame:
    """Write all six tables without one ledger's rows to a new folder, and count what went."""
    tables = {name: read_table(spark, base_dir, name) for name in S.TABLES}
    return erasure.erase_ledger(tables, ledger_id, _folder(spark, warehouse, f"erased-{uuid.uuid4().hex}"))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

_KNOWN = ", ".join(f"('{name}')" for name in S.CATEGORIES)

REPAIRED_LEDGER_SQL = f"""
WITH known(name) AS (VALUES {_KNOWN}),
keyed AS (SELECT *, lower(nfc_normalize(regexp_replace(regexp_replace(category, {CATEGORY_TOKENS_SQL}, '', 'g'),
                                                        '{OUTER_SPACE}', '', 'g'))) AS key FROM expenses),
n AS (SELECT k.*, COALESCE(known.name, category) AS new_category, CASE WHEN is_paid THEN payment_date END AS new_date,
             CASE WHEN attachment_type IS NOT NULL OR COALESCE(octet_length(attachment_data), 0) = 0
                    OR NOT contains(attachment_name, '.') THEN attachment_type
                  ELSE CASE lower(split_part(attachment_name, '.', -1)) WHEN 'pdf' THEN 'application/pdf'
                         WHEN 'png' THEN 'image/png' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg' END
             END AS new_type
      FROM keyed k LEFT JOIN known ON lower(known.name) = key)
SELECT id, ledger_id, name, amount, date, new_category AS category, notes, is_paid, new_date AS payment_date,
       attachment_name, new_type AS attachment_type, attachment_data,
       list_filter([CASE WHEN new_category IS DISTINCT FROM category THEN 'category' END,
                    CASE WHEN new_date IS DISTINCT FROM payment_date THEN 'payment_date' END,
                    CASE WHEN new_type IS DISTINCT FROM attachment_type THEN 'attachment_type' END],
                   lambda x: x IS NOT NULL) AS repaired
FROM n
"""

CHANGED_MONTHS_SQL = f"""
WITH winning AS (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY seq DESC) AS place
  FROM ({DISTINCT_EDITS_SQL}) WHERE amount >= 0),
changed AS (
  SELECT x.ledger_id, CASE WHEN w.seq IS NULL THEN x.amount ELSE w.amount END AS amount,
         CASE WHEN w.seq IS NULL THEN x.date ELSE w.date END AS date
  FROM expenses x LEFT JOIN winning w ON w.ledger_id = x.ledger_id AND w.id = x.id AND w.place = 1
  WHERE NOT EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = x.ledger_id AND d.id = x.id)
  UNION ALL SELECT ledger_id, amount, date FROM ({ACCEPTED_SUBMISSIONS_SQL})),
b AS (SELECT ledger_id, year(date)::INT AS year, month(date)::INT AS month, COUNT(*) AS n,
             COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total FROM expenses WHERE date IS NOT NULL GROUP BY ALL),
a AS (SELECT ledger_id, year(date)::INT AS year, month(date)::INT AS month, COUNT(*) AS n,
             COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total FROM changed WHERE date IS NOT NULL GROUP BY ALL)
SELECT ledger_id, year, month, b.total AS total_before, a.total AS total_after
FROM b FULL JOIN a USING (ledger_id, year, month)
WHERE b.n IS DISTINCT FROM a.n OR b.total IS DISTINCT FROM a.total
"""

ARCHIVED_RECEIPTS_SQL = """
WITH c AS (SELECT attachment_data AS content, 1 AS expense, 0 AS file FROM expenses
           UNION ALL SELECT content, 0, 1 FROM receipt_files)
SELECT sha256(content) AS digest, octet_length(content)::BIGINT AS bytes, SUM(expense)::BIGINT AS expenses,
       SUM(file)::BIGINT AS files, content
FROM c WHERE content IS NOT NULL GROUP BY content
"""

ERASED_ROWS_SQL = """
WITH d AS (SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object FROM expense_docs),
o AS (SELECT *, CASE WHEN is_object AND json_type(line, '$.ledger_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     THEN (line ->> '$.ledger_id')::DOUBLE = 7000000000 ELSE false END AS named,
             CASE WHEN is_object AND json_type(line, '$._id."$oid"') = 'VARCHAR' THEN line ->> '$._id."$oid"' END AS oid FROM d),
counts AS (
  SELECT 'expenses' AS t, COUNT(*) AS n, COUNT(*) FILTER (ledger_id = 7000000000) AS e FROM expenses
  UNION ALL SELECT 'expense_inserts', COUNT(*), COUNT(*) FILTER (ledger_id = 7000000000) FROM expense_inserts
  UNION ALL SELECT 'expense_edits', COUNT(*), COUNT(*) FILTER (ledger_id = 7000000000) FROM expense_edits
  UNION ALL SELECT 'expense_deletes', COUNT(*), COUNT(*) FILTER (ledger_id = 7000000000) FROM expense_deletes
  UNION ALL SELECT 'receipt_files', COUNT(*), COUNT(*) FILTER (regexp_matches(path, '/7000000000/[^/]*/[^/]*$')) FROM receipt_files
  UNION ALL SELECT 'expense_docs', COUNT(*), COUNT(*) FILTER (
    named OR oid IN (SELECT oid FROM o WHERE named AND oid IS NOT NULL)
    OR NOT is_object AND regexp_matches(line, '(^|[^0-9])7000000000([^0-9]|$)')) FROM o)
SELECT t AS table_name, n::BIGINT AS rows_before, e::BIGINT AS erased, (n - e)::BIGINT AS rows_after FROM counts
"""
