"""Open payments, tested forecasts, chart data and suggested categories on ledgers made
up for the tests."""

from collections import defaultdict
from decimal import Decimal

from ledgerlake import schema as S
from ledgerlake.operators import outlook
from ledgerlake.plans import outlook as jobs
from tests.builders import d, golden, ledger


def test_open_amount_follows_payments_across_years(spark):
    rows = [("a", 100, "2023-12-10", True, "2024-02-01"), ("b", 40, "2024-02-05", True, None),
            ("c", 30, "2024-02-06", False, "2024-02-07"), ("e", 5, "2024-04-01", True, "2024-03-01"),
            ("f", None, "2024-05-01", True, None)]
    table = ledger(spark, [
        {"ledger_id": 1, "id": i, "name": i, "amount": a, "date": d(day), "is_paid": paid, "payment_date": on and d(on)}
        for i, a, day, paid, on in rows])
    found = [tuple(r)[1:] for r in outlook.payables_by_month(table).orderBy("year", "month").collect()]
    assert found == [(2023, 12, 100, 0, 100), (2024, 2, 70, 140, 30), (2024, 3, 0, 5, 25), (2024, 4, 5, 0, 30)]


def test_backtest_compares_with_the_next_calendar_month(spark):
    spent = {(2023, 10): 1200, (2023, 11): 1500, (2023, 12): 900, (2024, 1): 570, (2024, 3): 10, (2024, 4): 10}
    table = ledger(spark, [{"ledger_id": 1, "id": f"{y}{m}", "name": "x", "amount": a, "date": d(f"{y}-{m:02d}-01")}
                           for (y, m), a in spent.items()])
    row, = outlook.forecast_backtest(table).collect()
    assert (row["year"], row["month"], row["actual"]) == (2024, 1, Decimal(570))
    assert abs(row["forecast"] - 1140) < 1e-9 and abs(row["ratio"] - 2) < 1e-9


def test_day_entries_add_up_to_the_categories(spark):
    sums = defaultdict(Decimal)
    for row in outlook.year_charts(golden(spark), 2024).where("category is null or category <> 'Aluguel'").collect():
        sums[row["ledger_id"], row["chart"]] += row["total"]
    assert all(sums[one, "day"] == sums[one, "category"] for one in (1, 2, 3, 4))
    assert not outlook.year_charts(golden(spark), 9999).count()


def test_dashboard_figures_are_written(spark, small_dir, tmp_path):
    jobs.year_dashboard_export(spark, small_dir, 2024, str(tmp_path / "out"))
    figures = spark.read.parquet(str(tmp_path / "out" / "figures"))
    assert figures.count() and {r["year"] for r in figures.select("year").distinct().collect()} == {2024}


def test_suggestions_follow_names_then_words(spark):
    rows = [("Conta de luz", "Energia"), ("conta de luz", "Energia"), ("Conta de luz", "Outros"),
            ("Mercado", "Alimentação"), ("Mercado", "Unlisted"),
            (" CONTA DE LUZ\t", None), ("Mercado central", None), ("Qwerty", None), ("", None), (None, None)]
    table = ledger(spark, [{"ledger_id": 1, "id": str(i), "name": n, "amount": 1, "date": d("2024-01-01"), "category": c}
                           for i, (n, c) in enumerate(rows)])
    found = {r["id"]: r["suggested"] for r in outlook.suggest_categories(table).collect()}
    assert found == {"5": "Energia", "6": "Alimentação", "7": "Outros", "8": "Outros", "9": "Outros"}
    untaught = outlook.suggest_categories(table.where("category is null")).collect()
    assert {r["suggested"] for r in untaught} == {"Outros"}


def test_suggestions_for_names_with_one_known_category(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/expenses.parquet").select("name", "category").collect()
    meanings = defaultdict(set)
    for row in stored:
        if row["name"] and row["category"] in S.CATEGORIES:
            meanings[row["name"].strip().lower()].add(row["category"])
    suggested = jobs.category_suggest(spark, small_dir).collect()
    assert len(suggested) == sum(row["category"] is None for row in stored)
    sure = [(r["suggested"], meanings[r["name"].strip().lower()]) for r in suggested
            if r["name"] and len(meanings[r["name"].strip().lower()]) == 1]
    assert sum(got in known for got, known in sure) >= 0.95 * len(sure)
