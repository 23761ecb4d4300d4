"""The annual analysis and period reports on a ledger checked by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import annual, changes, reports
from tests.builders import d, golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark).cache()


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_monthly_series_skips_gaps_and_other_years(g):
    s = by_key(annual.monthly_series(g).where("year = 2024"), "ledger_id", "month")
    assert {k: v["total"] for k, v in s.items()} == {
        (1, 1): Decimal("1200.00"), (1, 2): Decimal("1500.00"), (1, 4): Decimal("900.00"),
        (2, 1): Decimal("0.00"), (2, 2): Decimal("0.00"), (2, 3): Decimal("60.00"),
        (3, 1): Decimal("1100.00"), (4, 6): Decimal("800.00")}


def test_growth_and_change(g):
    c = by_key(annual.monthly_changes(annual.monthly_series(g)).where("year = 2024"), "ledger_id", "month")
    assert [c[(1, m)]["pct"] for m in (1, 2, 4)] == [0.0, 25.0, -40.0]
    assert [c[(1, m)]["change"] for m in (1, 2, 4)] == [Decimal("0.00"), Decimal("300.00"), Decimal("-600.00")]
    assert [c[(2, m)]["pct"] for m in (1, 2, 3)] == [0.0, 0.0, None]
    assert c[(2, 3)]["change"] == Decimal("60.00")
    assert c[(3, 1)]["pct"] == 0.0 and c[(4, 6)]["pct"] == 0.0


def test_annual_report(g):
    r = by_key(annual.annual_report(g).where("year = 2024"), "ledger_id")
    one, two, three, four = r[(1,)], r[(2,)], r[(3,)], r[(4,)]
    assert (one["months"], one["monthly_average"]) == (3, 1200.0)
    assert one["forecast"] == pytest.approx(1140.0) and one["forecast_status"] == "ok"
    assert (one["top_category"], one["top_total"]) == ("Aluguel", Decimal("2000.00"))
    assert (one["top_nonrent"], one["nonrent_total"], one["tip"]) == ("Energia", Decimal("1100.00"), True)
    assert one["spike_mean"] == pytest.approx(1600 / 3)
    assert (one["spike_max"], one["spike_date"], one["spike_alert"]) == (Decimal("900.00"), d("2024-04-10"), True)
    assert two["monthly_average"] == 20.0
    assert (two["forecast"], two["forecast_status"]) == (None, "undefined_growth")
    assert (two["spike_mean"], two["spike_max"], two["spike_alert"]) == (20.0, Decimal("60.00"), True)
    assert (three["top_category"], three["top_total"]) == ("Viagem", Decimal("150.00"))
    assert three["top_nonrent"] == "Viagem" and three["tip"] is False
    assert (three["spike_mean"], three["spike_max"], three["spike_alert"]) == (200.0, Decimal("300.00"), False)
    assert three["forecast_status"] == "insufficient_data"
    assert (four["top_category"], four["top_nonrent"], four["spike_alert"], four["tip"]) == (
        "Aluguel", None, None, None)


def test_december_is_not_january_predecessor(g):
    jan = annual.monthly_changes(annual.monthly_series(g)).where("ledger_id = 1 AND year = 2024 AND month = 1")
    assert jan.first()["pct"] == 0.0


def test_february_breakdowns_reconcile(g):
    cats = {r["category"]: r["total"] for r in reports.category_totals_month(g, 2, 2024).where("ledger_id = 1").collect()}
    assert cats == {"Aluguel": Decimal("1000.00"), "Alimentação": Decimal("400.00"), "Água": Decimal("100.00")}
    days = {r["day"]: r["total"] for r in reports.daily_totals_month(g, 2, 2024).where("ledger_id = 1").collect()}
    assert days == {2: Decimal("500.00"), 5: Decimal("1000.00")}
    summary = by_key(reports.period_totals(g, 2, 2024), "ledger_id")
    assert summary[(1,)]["total"] == Decimal("1500.00") and summary[(1,)]["total_text"] == "R$ 1.500,00"
    assert summary[(4,)]["expense_count"] == 0 and summary[(4,)]["total"] == Decimal("0.00")


def test_shares_add_up_to_100(g):
    shares = reports.category_share_month(g, 2, 2024).groupBy("ledger_id").agg(
        F.sum("share").alias("s"), F.sum("total").alias("t"))
    for r in shares.collect():
        if r["t"] > 0:
            assert r["s"] == pytest.approx(100.0)
        else:
            assert r["s"] is None


def test_value_changes_add_up_to_last_minus_first(g):
    ch = annual.monthly_changes(annual.monthly_series(g)).where("year = 2024")
    agg = ch.groupBy("ledger_id").agg(F.sum("change").alias("s"), F.max_by("total", "month").alias("last"),
                                      F.min_by("total", "month").alias("first"))
    for r in agg.collect():
        assert r["s"] == r["last"] - r["first"]


def test_day_matrix_in_date_order_with_labels(g):
    m = annual.day_category_pivot(g, 2024).where("ledger_id = 1").orderBy("date").collect()
    assert [r["day_label"] for r in m] == ["10/01", "02/02", "10/04"]
    assert m[1]["agua"] == Decimal("100.00") and m[1]["alimentacao"] == Decimal("400.00")
    assert m[1]["day_total"] == Decimal("500.00") and m[1]["energia"] == Decimal("0.00")


def test_lookup_by_name_takes_lowest_id(spark, g):
    names = spark.createDataFrame([(1, "Power"), (1, "Nothing"), (1, None)], "ledger_id long, name string")
    got = changes.lookup_by_name(g, names).collect()
    assert [(r["name"], r["id"]) for r in got] == [("Power", "02")]
    april = changes.lookup_by_name(g, names, month=4, year=2024).collect()
    assert [(r["name"], r["id"]) for r in april] == [("Power", "06")]


def test_top_category_tie_goes_to_code_point_order(g):
    top = by_key(annual.top_category(g), "ledger_id", "year")
    assert top[(3, 2024)]["category"] == "Viagem"  # 'Água' sorts after 'Viagem' by code point


def test_spike_alert_has_no_row_for_rent_only_year(g):
    assert annual.daily_spike_alert(g).where("ledger_id = 4").count() == 0
    assert annual.top_category_excluding_rent(g).where("ledger_id = 4").count() == 0


def test_annual_report_of_a_ledger_without_dates(spark, g):
    undated = g.withColumn("date", F.lit(None).cast("date"))
    report = annual.annual_report(undated)
    assert report.count() == 0 and report.columns[:3] == ["ledger_id", "year", "months"]
