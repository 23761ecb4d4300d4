"""Inserts, edits and deletes on one shared ledger (see ``sources.live``)."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changes
from ledgerlake.operators.reports import money_sum
from ledgerlake.plans.changes import ACCEPTED_SUBMISSIONS_SQL, DISTINCT_EDITS_SQL
from ledgerlake.session import warehouse_dir
from ledgerlake.sources import live
from ledgerlake.sources.tables import read_table, table_state

STEPS = ["stored", "insert", "edit", "delete"]
_TABLES = ["expenses", "expense_inserts", "expense_edits", "expense_deletes"]


def insert_expenses(root: str, step: str, inserts: DataFrame) -> None:
    """Add the accepted submissions to the ledger under ``root``; rejects are written
    beside it as ``rejected``."""
    def new_rows(ledger: DataFrame) -> tuple[DataFrame, live.Sides]:
        result = changes.add_expenses(ledger, inserts)
        return result.appended, {"rejected": result.rejected}
    live.append(inserts.sparkSession, root, step, new_rows)


def edit_expenses(root: str, step: str, edits: DataFrame) -> None:
    """Apply the edits to the ledger under ``root``; rejects are written beside it."""
    usable = changes.usable_edits(edits)
    live.rewrite(edits.sparkSession, root, step, usable,
                 lambda rows: changes.apply_resolved(rows, changes.resolve_edits(usable)),
                 lambda ledger: {"rejected": changes.edit_rejects(ledger, edits)})


def delete_expenses(root: str, step: str, deletes: DataFrame) -> None:
    """Remove the requested expenses from the ledger under ``root``; the number removed
    from each ledger is written beside it as ``removed``."""
    live.rewrite(deletes.sparkSession, root, step, deletes,
                 lambda rows: changes.delete_expenses(rows, deletes),
                 lambda ledger: {"removed": changes.deleted_count(ledger, deletes)})


def live_ledger_cycle(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Commit the stored expenses, then all inserts, edits and deletes, one after another
    to one ledger; returns every ledger's monthly totals after each step.

    The ledger's folder in ``warehouse`` belongs to these input tables, so a run that was
    stopped goes on with the first step that isn't committed."""
    stored, inserts, edits, deletes = (read_table(spark, base_dir, name) for name in _TABLES)
    states = "".join(table_state(spark, base_dir, name) for name in _TABLES)
    folder = hashlib.sha256(states.encode()).hexdigest()[:16]
    root = f"{(warehouse or warehouse_dir(spark)).rstrip('/')}/live-{folder}"
    live.append(spark, root, "stored", lambda _: (stored, {}))
    insert_expenses(root, "insert", inserts)
    edit_expenses(root, "edit", edits)
    delete_expenses(root, "delete", deletes)

    def totals(step: str) -> DataFrame:
        return (live.read_ledger(spark, root, step).where("date is not null").groupBy("ledger_id", "year", "month")
                .agg(F.count(F.lit(1)).alias("expenses"), money_sum().alias("total"))
                .select(F.lit(step).alias("step"), "ledger_id", "year", "month", "expenses", "total"))
    return reduce(DataFrame.unionByName, map(totals, STEPS))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

TOTALS_AFTER_EACH_STEP_SQL = f"""
WITH stored AS (SELECT id, ledger_id, amount, date FROM expenses),
inserted AS (SELECT * FROM stored UNION ALL SELECT id, ledger_id, amount, date FROM ({ACCEPTED_SUBMISSIONS_SQL})),
winning AS (
  SELECT *, row_number() OVER (PARTITION BY ledger_id, id ORDER BY seq DESC) AS place
  FROM ({DISTINCT_EDITS_SQL}) WHERE amount >= 0),
edited AS (
  SELECT i.id, i.ledger_id, CASE WHEN w.seq IS NULL THEN i.amount ELSE w.amount END AS amount,
         CASE WHEN w.seq IS NULL THEN i.date ELSE w.date END AS date
  FROM inserted i LEFT JOIN winning w ON w.ledger_id = i.ledger_id AND w.id = i.id AND w.place = 1),
remaining AS (
  SELECT * FROM edited e
  WHERE NOT EXISTS (SELECT 1 FROM expense_deletes d WHERE d.ledger_id = e.ledger_id AND d.id = e.id)),
steps AS (
  SELECT 'stored' AS step, * FROM stored UNION ALL SELECT 'insert', * FROM inserted
  UNION ALL SELECT 'edit', * FROM edited UNION ALL SELECT 'delete', * FROM remaining)
SELECT step, ledger_id, year(date)::INT AS year, month(date)::INT AS month, COUNT(*)::BIGINT AS expenses,
       COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total
FROM steps WHERE date IS NOT NULL GROUP BY ALL
"""
