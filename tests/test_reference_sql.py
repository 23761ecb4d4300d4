"""Every exact job against its DuckDB reference SQL, on the small tables and on
the odd ones (NULLs, repeated rows, repeated keys)."""

import pytest

from ledgerlake.plans import (annual, changes, households, imports, ledger_quality, live, outlook, receipts, replay,
                              reports, upkeep)
from tests.helpers import assert_same, duck

CASES = [
    (reports.ledger_scan, reports.LEDGER_SCAN_SQL),
    (reports.filter_month, reports.MARCH_2024_ROWS_SQL),
    (reports.filter_year, reports.YEAR_2023_ROWS_SQL),
    (reports.exclude_rent, reports.NON_RENT_ROWS_SQL),
    (reports.date_parts, reports.DATE_PARTS_SQL),
    (reports.date_labels, reports.DATE_LABELS_SQL),
    (reports.money_format, reports.MONEY_TEXT_PER_EXPENSE_SQL),
    (reports.expense_label, reports.EXPENSE_LABEL_SQL),
    (reports.monthly_totals, reports.MONTHLY_TOTALS_SQL),
    (reports.category_totals_all_months, reports.CATEGORY_TOTALS_ALL_MONTHS_SQL),
    (reports.daily_totals_all_history, reports.DAILY_TOTALS_ALL_HISTORY_SQL),
    (reports.platform_monthly_totals, reports.PLATFORM_MONTHLY_TOTALS_SQL),
    (reports.category_totals_month, reports.MARCH_2024_CATEGORY_TOTALS_SQL),
    (reports.daily_totals_month, reports.MARCH_2024_DAILY_TOTALS_SQL),
    (reports.category_share_month, reports.MARCH_2024_CATEGORY_SHARE_SQL),
    (reports.paid_unpaid_totals, reports.MARCH_2024_PAID_UNPAID_SQL),
    (reports.period_summary, reports.MARCH_2024_SUMMARY_SQL),
    (reports.period_statement, reports.MARCH_2024_STATEMENT_SQL),
    (reports.distinct_names, reports.MARCH_2024_DISTINCT_NAMES_SQL),
    (reports.expenses_newest_first, reports.NEWEST_FIRST_POSITIONS_SQL),
    (reports.newest_expenses_page, reports.FIRST_PAGES_SQL),
    (annual.monthly_totals_year, annual.YEAR_2024_MONTHLY_TOTALS_SQL),
    (annual.monthly_average, annual.MONTHLY_AVERAGE_SQL),
    (annual.monthly_pct_change, annual.MONTHLY_PCT_CHANGE_SQL),
    (annual.monthly_value_change, annual.MONTHLY_VALUE_CHANGE_SQL),
    (annual.percent_format, annual.PERCENT_TEXT_SQL),
    (annual.saving_tip_text, annual.SAVING_TIP_TEXT_SQL),
    (annual.next_month_forecast, annual.FORECAST_SQL),
    (annual.category_totals_year, annual.CATEGORY_YEAR_RANKS_SQL),
    (annual.category_share_year, annual.CATEGORY_YEAR_SHARE_SQL),
    (annual.top_category, annual.TOP_CATEGORY_SQL),
    (annual.top_category_excluding_rent, annual.TOP_NONRENT_CATEGORY_SQL),
    (annual.daily_spike_alert, annual.DAILY_SPIKE_SQL),
    (annual.day_category_pivot, annual.YEAR_2024_DAY_CATEGORY_SQL),
    (annual.annual_report, annual.ANNUAL_REPORT_SQL),
    (outlook.payables_by_month, outlook.PAYABLES_SQL),
    (outlook.forecast_backtest, outlook.FORECAST_BACKTEST_SQL),
    (outlook.year_dashboard_export, outlook.YEAR_2024_CHARTS_SQL),
    (ledger_quality.ledger_quality_audit, ledger_quality.QUALITY_AUDIT_SQL),
    (ledger_quality.category_resolve, ledger_quality.CATEGORY_RESOLVE_SQL),
    (ledger_quality.repeated_expenses, ledger_quality.REPEATED_EXPENSES_SQL),
    (ledger_quality.retried_requests, ledger_quality.RETRIED_REQUESTS_SQL),
    (ledger_quality.attachment_classify, ledger_quality.ATTACHMENT_CLASSIFY_SQL),
    (ledger_quality.attachment_state_counts, ledger_quality.ATTACHMENT_STATE_COUNTS_SQL),
    (ledger_quality.attachment_export, ledger_quality.PDF_EXPORT_SQL),
    (ledger_quality.receipt_gallery_export, ledger_quality.MARCH_2024_GALLERY_SQL),
    (changes.expense_validate, changes.SUBMISSION_ERRORS_SQL),
    (changes.category_clean, changes.CLEANED_CATEGORIES_SQL),
    (changes.date_normalize, changes.SUBMITTED_DAYS_SQL),
    (changes.add_expenses_batch, changes.ACCEPTED_SUBMISSIONS_SQL),
    (changes.edit_expenses_batch, changes.EDITED_LEDGER_SQL),
    (changes.edit_rejects, changes.EDIT_REJECTS_SQL),
    (changes.latest_edit_per_expense, changes.WINNING_EDITS_SQL),
    (changes.expense_audit_trail, changes.EDIT_HISTORY_SQL),
    (changes.payment_status, changes.EDIT_PAYMENT_STATUS_SQL),
    (changes.lookup_by_name, changes.FIRST_EXPENSE_BY_NAME_SQL),
    (changes.delete_expenses_batch, changes.LEDGER_AFTER_DELETES_SQL),
    (changes.deleted_count, changes.DELETED_PER_LEDGER_SQL),
    (changes.ledger_change_apply, changes.CHANGE_SUMMARY_SQL),
    (changes.current_ledger, changes.CURRENT_LEDGER_SQL),
    (changes.ledger_write, changes.LEDGER_WITH_PERIODS_SQL),
    (live.live_ledger_cycle, live.TOTALS_AFTER_EACH_STEP_SQL),
    (replay.ledger_batch_replay, replay.BATCH_REPLAY_SQL),
    (imports.amount_parse, imports.AMOUNT_READINGS_SQL),
    (imports.import_error_summary, imports.IMPORT_ERRORS_SQL),
    (imports.ledger_import_export, imports.IMPORTED_LEDGER_SQL),
    (imports.ledger_backup_restore, reports.LEDGER_SCAN_SQL),
    (receipts.receipt_folder_ingest, receipts.LEDGER_WITH_RECEIPTS_SQL),
    (receipts.receipt_ingest_report, receipts.RECEIPT_OUTCOMES_SQL),
    (households.recurring_bills, households.RECURRING_BILLS_SQL),
    (households.peer_comparison, households.PEER_COMPARISON_SQL),
    (upkeep.ledger_repair, upkeep.REPAIRED_LEDGER_SQL),
    (upkeep.monthly_totals_upkeep, upkeep.CHANGED_MONTHS_SQL),
    (upkeep.receipt_archive, upkeep.ARCHIVED_RECEIPTS_SQL),
    (upkeep.ledger_erase, upkeep.ERASED_ROWS_SQL),
]


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, connections, tables, job, sql):
    base_dir, con = connections[tables]
    assert_same(job(spark, base_dir), con, sql)
