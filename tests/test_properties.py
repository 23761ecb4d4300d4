"""Laws that tie the reports together, on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import annual, changes, reports
from ledgerlake.sources.tables import read_expenses, read_table


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def ledger(spark, request):
    return read_expenses(spark, request.getfixturevalue(request.param))


def totals(df, value="total"):
    return {r["ledger_id"]: r[value] for r in df.groupBy("ledger_id").agg(F.sum(value).alias(value)).collect()}


def test_breakdowns_add_up_to_the_period_total(ledger):
    period = {r["ledger_id"]: r["total"] for r in reports.period_totals(ledger, 3, 2024).collect()
              if r["expense_count"] > 0}
    assert totals(reports.category_totals_month(ledger, 3, 2024)) == period
    assert totals(reports.daily_totals_month(ledger, 3, 2024)) == period
    paid = reports.paid_unpaid_totals(ledger, 3, 2024).collect()
    assert {r["ledger_id"]: r["paid_total"] + r["unpaid_total"] for r in paid} == period


def test_all_month_breakdown_matches_monthly_totals(ledger):
    by_cat = (reports.category_totals_all_months(ledger).groupBy("ledger_id", "year", "month")
              .agg(F.sum("total").alias("t")))
    monthly = reports.monthly_totals(ledger)
    diff = by_cat.join(monthly, ["ledger_id", "year", "month"], "full").where(
        ~F.col("t").eqNullSafe(F.col("total")))
    assert diff.count() == 0


def test_a_ledgers_report_ignores_other_ledgers(ledger):
    hot = ledger.groupBy("ledger_id").count().orderBy(F.desc("count")).first()["ledger_id"]
    alone = annual.annual_report(ledger.where(F.col("ledger_id") == hot)).collect()
    within = annual.annual_report(ledger).where(F.col("ledger_id") == hot).collect()
    assert sorted(alone, key=lambda r: r["year"]) == sorted(within, key=lambda r: r["year"])


def test_insert_then_delete_restores_the_ledger(spark, small_dir):
    ledger = read_expenses(spark, small_dir)
    result = changes.add_expenses(ledger, read_table(spark, small_dir, "expense_inserts"))
    requests = result.appended.select("ledger_id", "id", F.lit(dt.datetime(2025, 1, 1)).alias("requested_at"))
    restored = changes.delete_expenses(result.ledger, requests)
    assert restored.exceptAll(ledger).count() == 0 and ledger.exceptAll(restored).count() == 0


def test_replaying_the_same_edits_changes_nothing(spark, small_dir):
    ledger = read_expenses(spark, small_dir)
    edits = read_table(spark, small_dir, "expense_edits")
    once = changes.edit_expenses(ledger, edits).ledger
    twice = changes.edit_expenses(once, edits).ledger
    assert once.exceptAll(twice).count() == 0
