"""Jobs that show households where they could save: bills that return every month, and
spending beside that of all other households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import households
from ledgerlake.sources.tables import read_expenses


def recurring_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The bills that return every month, how their amount developed and which have stopped."""
    return households.recurring_bills(read_expenses(spark, base_dir))


def peer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each household spends a month on a category, beside all other households."""
    return households.peer_comparison(read_expenses(spark, base_dir))


# ---- reference SQL (DuckDB, tables registered as views under their names) -----

RECURRING_BILLS_SQL = f"""
WITH e AS (SELECT ledger_id, amount, year(date) * 12 + month(date) - 1 AS m,
                  lower(regexp_replace(name, '{households.OUTER_SPACE}', '', 'g')) AS bill
           FROM expenses WHERE date IS NOT NULL),
latest AS (SELECT ledger_id, max(m) AS latest FROM e GROUP BY ledger_id),
t AS (SELECT ledger_id, bill, m, COALESCE(SUM(amount), 0)::DECIMAL(18,2) AS total FROM e WHERE bill <> '' GROUP BY ALL),
r AS (SELECT *, m - row_number() OVER (PARTITION BY ledger_id, bill ORDER BY m) AS run FROM t)
SELECT ledger_id, bill, make_date(min(m) // 12, min(m) % 12 + 1, 1) AS first_month,
       make_date(max(m) // 12, max(m) % 12 + 1, 1) AS last_month, COUNT(*)::BIGINT AS months,
       arg_min(total, m) AS first_total, arg_max(total, m) AS last_total, any_value(latest) > max(m) AS stopped
FROM r JOIN latest USING (ledger_id) GROUP BY ledger_id, bill, run HAVING COUNT(*) >= 3
"""

PEER_COMPARISON_SQL = """
WITH e AS (SELECT *, year(date)::INT AS year FROM expenses WHERE date IS NOT NULL),
active AS (SELECT ledger_id, year, COUNT(DISTINCT month(date)) AS n FROM e GROUP BY ALL),
cents AS (SELECT ledger_id, year, category, (COALESCE(SUM(amount), 0) * 100)::HUGEINT AS c FROM e
          WHERE category IS NOT NULL GROUP BY ALL),
a AS (SELECT ledger_id, year, category,  -- halves away from zero
             (sign(c) * ((2 * abs(c) + n) // (2 * n)) * 0.01)::DECIMAL(18,2) AS average
      FROM cents JOIN active USING (ledger_id, year))
SELECT *, COUNT(*) OVER g AS households, median(average::DOUBLE) OVER g AS typical,
       rank() OVER (PARTITION BY year, category ORDER BY average DESC) AS position
FROM a WINDOW g AS (PARTITION BY year, category)
"""
