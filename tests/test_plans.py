"""Physical plan checks: pushed filters, pruned columns, no Python in the plan."""

import pytest

from ledgerlake.plans import annual, changes, imports, ledger_quality, receipts, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, small_dir):
    p = plan(reports.filter_month(spark, small_dir))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in p


@pytest.mark.parametrize("job", [
    reports.monthly_totals, reports.category_totals_month, reports.period_summary, reports.period_statement,
    annual.annual_report, annual.day_category_pivot, annual.next_month_forecast, ledger_quality.ledger_quality_audit,
])
def test_reports_never_read_attachment_bytes(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "attachment_data" not in p
    if "FileScan" in p:
        assert "ReadSchema" in p


@pytest.mark.parametrize("job", [
    reports.expenses_newest_first, reports.period_statement, annual.percent_format, annual.annual_report,
    changes.latest_edit_per_expense, imports.import_error_summary, receipts.receipt_ingest_report,
    ledger_quality.approx_distinct_names,
])
def test_no_python_in_the_plan(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "PythonUDF" not in p


def test_positions_read_the_checkpointed_rows(spark, small_dir):
    p = plan(reports.expenses_newest_first(spark, small_dir))
    assert "ExistingRDD" in p and "FileScan" not in p
