"""Change-batch jobs: validate and append submissions, apply edits and deletes,
and write each result as a new ledger version.

Jobs that write take ``warehouse`` (a folder shared by all executors); by
default it is ``session.warehouse_dir(spark)``. Each writes a complete new
version and commits it only when complete (see ``sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import functions
from ledgerlake import schema as S
from ledgerlake.operators import changes
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import versions
from ledgerlake.sources.buckets import bucketed_ledger
from ledgerlake.sources.tables import read_expenses, read_table, table_state


def _root(spark: SparkSession, warehouse: str | None, table: str) -> str:
    return f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/{table}"


def _inputs(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def expense_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first validation rule each submission breaks (or NULL), before insertion."""
    return changes.expense_validate(read_table(spark, base_dir, "expense_inserts"))


def category_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submitted category label with its form tokens removed."""
    cats = read_table(spark, base_dir, "expense_inserts").select("category").where(
        F.col("category").isNotNull()).distinct()
    return cats.select("category", functions.category_clean(F.col("category")).alias("cleaned"))


def date_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each submitted date reduced to its UTC calendar date."""
    dates = read_table(spark, base_dir, "expense_inserts").select(
        F.col("date").alias("submitted_date")).where(F.col("submitted_date").isNotNull()).distinct()
    return dates.select("submitted_date", functions.utc_date(F.col("submitted_date")).alias("day"))


def add_expenses_batch(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append accepted submissions to the ledger as a new version; returns the
    accepted submissions as ledger rows (rejects are ``InsertResult.rejected``)."""
    ledger, inserts = _inputs(spark, base_dir, "expenses", "expense_inserts")
    result = changes.add_expenses(ledger, inserts)
    versions.commit_next(result.ledger, _root(spark, warehouse, "ledger_after_inserts"),
                         side={"rejected": result.rejected})
    return result.accepted.select(*S.EXPENSE_COLUMNS, "request_id")


def edit_expenses_batch(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Apply all edits to the stored ledger as a new version (rejects committed beside
    it); returns the edited ledger."""
    ledger, edits = _inputs(spark, base_dir, "expenses", "expense_edits")
    result = changes.edit_expenses(ledger, edits)
    written = versions.commit_next(result.ledger, _root(spark, warehouse, "ledger_after_edits"),
                                   side={"rejected": result.rejected})
    return written.select(*S.EXPENSE_COLUMNS)


def edit_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edits that change nothing, with the reason."""
    ledger, edits = _inputs(spark, base_dir, "expenses", "expense_edits")
    return changes.edit_rejects(ledger, edits)


def latest_edit_per_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each edited expense, the winning edit and the edit supplying the attachment."""
    ledger, edits = _inputs(spark, base_dir, "expenses", "expense_edits")
    return changes.latest_edit_per_expense(ledger, edits)


def expense_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every accepted edit, which fields it really changed and the amount before and after."""
    ledger, edits = _inputs(spark, base_dir, "expenses", "expense_edits")
    return changes.edit_history(ledger, edits)


def payment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edit's payment date, kept only when the edit marks the expense as paid."""
    return changes.edit_payment_status(read_table(spark, base_dir, "expense_edits"))


def lookup_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each name an edit refers to, the ledger's first expense with exactly that name."""
    ledger, edits = _inputs(spark, base_dir, "expenses", "expense_edits")
    return changes.lookup_by_name(ledger, edits)


def delete_expenses_batch(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Remove the requested expenses as a new version (removal counts committed beside
    it); returns the remaining ledger."""
    ledger, deletes = _inputs(spark, base_dir, "expenses", "expense_deletes")
    written = versions.commit_next(changes.delete_expenses(ledger, deletes),
                                   _root(spark, warehouse, "ledger_after_deletes"),
                                   side={"removed": changes.deleted_count(ledger, deletes)})
    return written.select(*S.EXPENSE_COLUMNS)


def deleted_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger that asked for deletions, the stored expenses really removed."""
    ledger, deletes = _inputs(spark, base_dir, "expenses", "expense_deletes")
    return changes.deleted_count(ledger, deletes)


def ledger_change_apply(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """All pending inserts, edits and deletes as one new committed version; the
    per-ledger summary is returned."""
    ledger, inserts, edits, deletes = _inputs(
        spark, base_dir, "expenses", "expense_inserts", "expense_edits", "expense_deletes")
    result = changes.apply_changes(ledger, inserts, edits, deletes)
    versions.commit_next(result.ledger, _root(spark, warehouse, "ledger_changes"),
                         side={"summary": result.summary, "rejected_inserts": result.rejected_inserts,
                               "rejected_edits": result.rejected_edits})
    return versions.read_side(spark, _root(spark, warehouse, "ledger_changes"), "summary")


def current_ledger(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every expense as it stands with all pending edits, deletes and inserts, worked out on
    reading: no new version is written. The stored expenses are bucketed once, so that
    only the pending changes are shuffled."""
    ledger, inserts, edits, deletes = _inputs(
        spark, base_dir, "expenses", "expense_inserts", "expense_edits", "expense_deletes")
    table = f"ledger_{table_state(spark, base_dir, 'expenses')}"
    stored = bucketed_ledger(ledger, table, (warehouse or warehouse_dir(spark)).rstrip("/"))
    return changes.apply_changes(stored, inserts, edits, deletes).ledger


def ledger_write(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the stored ledger as a new version and return it read back."""
    return versions.commit_next(read_expenses(spark, base_dir), _root(spark, warehouse, "ledger"))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

CATEGORY_TOKENS_SQL = "'(" + "|".join(S.CATEGORY_TOKENS) + ") '"

# Ties on (batch_id, submitted_at): a valid delivery first, then the other fields, NULL first.
DELIVERY_ORDER_SQL = """batch_id, submitted_at,
    (name IS NULL OR name = '' OR amount IS NULL OR amount <= 0),
    name NULLS FIRST, amount NULLS FIRST, date NULLS FIRST, category NULLS FIRST, notes NULLS FIRST,
    attachment_name NULLS FIRST, attachment_type NULLS FIRST, attachment_data NULLS FIRST"""

FIRST_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, request_id ORDER BY {DELIVERY_ORDER_SQL}) AS rn
  FROM expense_inserts) WHERE rn = 1
"""

SUBMISSION_ERRORS_SQL = f"""
SELECT ledger_id, request_id,
       CASE WHEN name IS NULL OR name = '' THEN 'name_required'
            WHEN amount IS NULL OR amount <= 0 THEN 'amount_not_positive' END AS error
FROM ({FIRST_DELIVERIES_SQL})
"""

CLEANED_CATEGORIES_SQL = f"""
SELECT DISTINCT category, regexp_replace(category, {CATEGORY_TOKENS_SQL}, '', 'g') AS cleaned
FROM expense_inserts WHERE category IS NOT NULL
"""

SUBMITTED_DAYS_SQL = """
SELECT DISTINCT date AS submitted_date, (date AT TIME ZONE 'UTC')::DATE AS day
FROM expense_inserts WHERE date IS NOT NULL
"""

ACCEPTED_SUBMISSIONS_SQL = f"""
SELECT substr(sha256(ledger_id::VARCHAR || ':' || request_id), 1, 24) AS id, ledger_id, name, amount,
       (date AT TIME ZONE 'UTC')::DATE AS date,
       regexp_replace(category, {CATEGORY_TOKENS_SQL}, '', 'g') AS category,
       COALESCE(notes, '') AS notes, false AS is_paid, NULL::DATE AS payment_date,
       attachment_name, attachment_type, attachment_data, request_id
FROM ({FIRST_DELIVERIES_SQL})
WHERE NOT (name IS NULL OR name = '') AND NOT (amount IS NULL OR amount <= 0)
"""

DISTINCT_EDITS_SQL = "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM expense_edits) WHERE rn = 1"

CLASSIFIED_EDITS_SQL = f"""
SELECT e.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM expenses x WHERE x.ledger_id = e.ledger_id AND x.id = e.id)
         THEN 'unknown_expense'
       WHEN e.amount IS NULL THEN 'null_amount'
       WHEN e.amount < 0 THEN 'negative_amount' END AS reason
FROM ({DISTINCT_EDITS_SQL}) e
"""

EDIT_REJECTS_SQL = f"SELECT seq, ledger_id, id, reason FROM ({CLASSIFIED_EDITS_SQL}) WHERE reason IS NOT NULL"

WINNING_EDITS_SQL = f"""
WITH acc AS (SELECT * FROM ({CLASSIFIED_EDITS_SQL}) WHERE reason IS NULL)
SELECT ledger_id, id, COUNT(*)::BIGINT AS edits, MAX(seq) AS winning_seq,
       MAX(seq) FILTER (WHERE attachment_data IS NOT NULL) AS attachment_seq
FROM acc GROUP BY ledger_id, id
"""

EDITED_LEDGER_SQL = f"""
WITH acc AS (SELECT * FROM ({CLASSIFIED_EDITS_SQL}) WHERE reason IS NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY seq DESC) AS r FROM acc)
      WHERE r = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY seq DESC) AS r FROM acc
                     WHERE attachment_data IS NOT NULL) WHERE r = 1)
SELECT x.id, x.ledger_id,
  CASE WHEN w.seq IS NULL THEN x.name ELSE w.name END AS name,
  CASE WHEN w.seq IS NULL THEN x.amount ELSE w.amount END AS amount,
  CASE WHEN w.seq IS NULL THEN x.date ELSE w.date END AS date,
  CASE WHEN w.seq IS NULL THEN x.category ELSE regexp_replace(w.category, {CATEGORY_TOKENS_SQL}, '', 'g') END
    AS category,
  CASE WHEN w.seq IS NULL THEN x.notes ELSE w.notes END AS notes,
  CASE WHEN w.seq IS NULL THEN x.is_paid ELSE w.is_paid END AS is_paid,
  CASE WHEN w.seq IS NULL THEN x.payment_date WHEN w.is_paid THEN w.payment_date END AS payment_date,
  CASE WHEN a.seq IS NULL THEN x.attachment_name ELSE a.attachment_name END AS attachment_name,
  CASE WHEN a.seq IS NULL THEN x.attachment_type ELSE a.attachment_type END AS attachment_type,
  CASE WHEN a.seq IS NULL THEN x.attachment_data ELSE a.attachment_data END AS attachment_data
FROM expenses x
LEFT JOIN w ON w.ledger_id = x.ledger_id AND w.id = x.id
LEFT JOIN a ON a.ledger_id = x.ledger_id AND a.id = x.id
"""

_AUDITED = ["name", "amount", "date", "category", "notes", "is_paid", "payment_date", *S.ATTACHMENT_COLUMNS]

EDIT_HISTORY_SQL = f"""
WITH acc AS (SELECT * FROM ({CLASSIFIED_EDITS_SQL}) WHERE reason IS NULL),
steps AS (
  SELECT NULL::BIGINT AS seq, x.* FROM expenses x
  WHERE EXISTS (SELECT 1 FROM acc WHERE acc.ledger_id = x.ledger_id AND acc.id = x.id)
  UNION ALL BY NAME
  SELECT seq, ledger_id, id, name, amount, date, regexp_replace(category, {CATEGORY_TOKENS_SQL}, '', 'g') AS category,
         notes, is_paid, CASE WHEN is_paid THEN payment_date END AS payment_date,
         attachment_name, attachment_type, attachment_data FROM acc),
placed AS (
  SELECT *, row_number() OVER w AS place,
         count(CASE WHEN seq IS NULL OR attachment_data IS NOT NULL THEN 1 END) OVER w AS receipt
  FROM steps WINDOW w AS (PARTITION BY ledger_id, id ORDER BY seq NULLS FIRST)),
states AS (
  SELECT * REPLACE (first_value(attachment_name) OVER r AS attachment_name,
                    first_value(attachment_type) OVER r AS attachment_type,
                    first_value(attachment_data) OVER r AS attachment_data)
  FROM placed WINDOW r AS (PARTITION BY ledger_id, id, receipt ORDER BY place))
SELECT a.seq, a.ledger_id, a.id, b.seq AS previous_seq,
       list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _AUDITED)}],
                   lambda c: c IS NOT NULL) AS changed,
       b.amount AS amount_before, a.amount AS amount_after
FROM states a JOIN states b ON b.ledger_id = a.ledger_id AND b.id = a.id AND b.place = a.place - 1
"""

EDIT_PAYMENT_STATUS_SQL = """
SELECT DISTINCT seq, is_paid, CASE WHEN is_paid THEN payment_date END AS payment_date FROM expense_edits
"""

FIRST_EXPENSE_BY_NAME_SQL = """
WITH n AS (SELECT DISTINCT ledger_id, name FROM expense_edits WHERE name IS NOT NULL),
f AS (SELECT ledger_id, name, MIN(id) AS id FROM expenses WHERE name IS NOT NULL GROUP BY ledger_id, name)
SELECT n.ledger_id, n.name, f.id, x.date, x.amount
FROM n JOIN f ON f.ledger_id = n.ledger_id AND f.name = n.name
JOIN expenses x ON x.ledger_id = f.ledger_id AND x.id = f.id
"""

LEDGER_AFTER_DELETES_SQL = """
SELECT x.* FROM expenses x
WHERE NOT EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = x.ledger_id AND d.id = x.id)
"""

DELETED_PER_LEDGER_SQL = """
WITH m AS (SELECT x.ledger_id FROM expenses x
           WHERE EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = x.ledger_id AND d.id = x.id))
SELECT l.ledger_id, (SELECT COUNT(*) FROM m WHERE m.ledger_id = l.ledger_id)::BIGINT AS removed
FROM (SELECT DISTINCT ledger_id FROM expense_deletes) l
"""

CURRENT_LEDGER_SQL = f"""
SELECT x.* FROM ({EDITED_LEDGER_SQL}) x
WHERE NOT EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = x.ledger_id AND d.id = x.id)
UNION ALL BY NAME
SELECT * EXCLUDE (request_id) FROM ({ACCEPTED_SUBMISSIONS_SQL})
"""

CHANGE_SUMMARY_SQL = f"""
WITH acc AS (SELECT * FROM ({CLASSIFIED_EDITS_SQL}) WHERE reason IS NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY seq DESC) AS r FROM acc)
      WHERE r = 1),
old AS (
  SELECT x.ledger_id, w.seq IS NOT NULL AS edited,
         EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = x.ledger_id AND d.id = x.id) AS deleted,
         CASE WHEN w.seq IS NULL THEN x.amount ELSE w.amount END AS amount
  FROM expenses x LEFT JOIN w ON w.ledger_id = x.ledger_id AND w.id = x.id),
u AS (
  SELECT ledger_id, 1 AS before, edited::INT AS edited, deleted::INT AS deleted, 0 AS inserted,
         CASE WHEN NOT deleted THEN amount END AS amount FROM old
  UNION ALL
  SELECT ledger_id, 0, 0, 0, 1, amount FROM ({ACCEPTED_SUBMISSIONS_SQL}))
SELECT ledger_id, SUM(before)::BIGINT AS rows_before, SUM(edited)::BIGINT AS edited,
       SUM(deleted)::BIGINT AS deleted, SUM(inserted)::BIGINT AS inserted,
       (SUM(before) - SUM(deleted) + SUM(inserted))::BIGINT AS rows_after,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS amount_after
FROM u GROUP BY ledger_id
"""

LEDGER_WITH_PERIODS_SQL = """
SELECT id, ledger_id, name, amount, date, category, notes, is_paid, payment_date,
       attachment_name, attachment_type, attachment_data, year(date)::INT AS year, month(date)::INT AS month
FROM expenses
"""
