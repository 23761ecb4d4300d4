"""Results must not depend on the caller's session time zone or ANSI mode."""

import pytest

from ledgerlake.plans import annual, changes, imports
from tests.helpers import assert_same, duck


@pytest.fixture
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("job,sql", [
    (changes.date_normalize, changes.SUBMITTED_DAYS_SQL),
    (changes.add_expenses_batch, changes.ACCEPTED_SUBMISSIONS_SQL),
    (imports.ledger_import_export, imports.IMPORTED_LEDGER_SQL),
    (annual.annual_report, annual.ANNUAL_REPORT_SQL),
], ids=["date_normalize", "add_expenses_batch", "ledger_import_export", "annual_report"])
def test_same_result_in_another_time_zone_without_ansi(other_settings, odd_dir, job, sql):
    assert_same(job(other_settings, odd_dir), duck(odd_dir), sql)
