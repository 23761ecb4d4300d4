"""The learned forecast against the moving-average one, and its laws."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import learned_forecast as learned
from ledgerlake.operators import outlook as rules
from ledgerlake.plans import outlook
from ledgerlake.sources.tables import read_expenses
from tests.builders import golden


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_learned_forecast_is_clearly_closer(spark, request, tables):
    base_dir = request.getfixturevalue(tables)
    got = {(r["ledger_id"], r["year"], r["month"]): r for r in outlook.learned_forecast(spark, base_dir).collect()}
    assert all(0 <= r["forecast"] < float("inf") for r in got.values())
    tested = [r for r in rules.forecast_backtest(read_expenses(spark, base_dir).where("year(date) = 2024")).collect()
              if r["forecast"] is not None]
    assert len(tested) >= 20

    def error(forecast):
        return median(abs(forecast(r) - float(r["actual"])) for r in tested)
    assert all(got[r["ledger_id"], r["year"], r["month"]]["actual"] == r["actual"] for r in tested)
    assert error(lambda r: got[r["ledger_id"], r["year"], r["month"]]["forecast"]) <= 0.4 * error(lambda r: r["forecast"])


def test_later_expenses_never_change_a_forecast(spark, small_dir, scratch):
    ledger = read_expenses(spark, small_dir)
    weights = learned.learn_forecast(ledger, 2024)
    learned.save_model(spark, weights, f"{scratch}/model")
    assert learned.load_model(spark, f"{scratch}/model") == weights
    assert learned.learn_forecast(ledger.where("date < '2024-01-01'"), 2024) == pytest.approx(weights)
    whole = learned.forecast_months(ledger, weights, 2024).where("month <= 6")
    earlier = learned.forecast_months(ledger.where("date < '2024-06-01'"), weights, 2024)
    keys = ["ledger_id", "year", "month", F.round("forecast", 6)]
    assert sorted(whole.select(*keys).collect()) == sorted(earlier.select(*keys).collect())


def test_forecast_after_a_single_month(spark):
    ledger = golden(spark)
    weights = learned.learn_forecast(ledger.limit(0), 2024)
    rows = {(r["ledger_id"], r["month"]): r for r in learned.forecast_months(ledger, weights, 2024).collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 2), (2, 3), (2, 4), (3, 2), (4, 7)}
    assert rows[1, 1]["forecast"] == pytest.approx(50) and rows[1, 3]["actual"] is None and rows[2, 2]["actual"] == 0
