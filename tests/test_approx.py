"""Estimates against brute force on the stored tables."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import approx
from ledgerlake.sources.tables import read_expenses


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distinct_names_within_bounds(spark, request, tables):
    e = read_expenses(spark, request.getfixturevalue(tables))
    est = approx.approx_distinct_names(e)
    exact = (e.where("date IS NOT NULL").groupBy("ledger_id", F.year("date").alias("year"))
             .agg(F.countDistinct("name").alias("exact"), F.count(F.lit(1)).alias("n")))
    for r in est.join(exact, ["ledger_id", "year"]).collect():
        assert r["rows"] == r["n"]
        if r["exact"] <= 100:
            assert r["names"] == r["exact"]
        else:
            assert abs(r["names"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_daily_quantiles_within_rank_tolerance(spark, request, tables):
    e = read_expenses(spark, request.getfixturevalue(tables))
    est = {(r["ledger_id"], r["year"]): r for r in approx.approx_daily_spend_quantiles(e).collect()}
    days = (e.where("date IS NOT NULL").groupBy("ledger_id", "date")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("t"))
            .groupBy("ledger_id", F.year("date").alias("year")).agg(F.sort_array(F.collect_list("t")).alias("v")))
    rows = days.collect()
    assert len(rows) == len(est)
    for r in rows:
        got, values, n = est[(r["ledger_id"], r["year"])], r["v"], len(r["v"])
        assert got["days"] == n
        for q, col in ((0.5, "median"), (0.9, "p90")):
            k = math.ceil(q * n)
            if n <= 100:
                assert got[col] == values[k - 1]
            else:
                positions = [i + 1 for i, v in enumerate(values) if v == got[col]]
                assert positions and min(abs(p - k) for p in positions) <= 0.01 * n


def test_estimates_on_large_groups(spark):
    # One ledger-year with 20,000 distinct names over 60,000 rows and a full year
    # of days, so both estimates work outside their exact range.
    rows = (spark.range(0, 60000)
            .select(F.lit(1).cast("long").alias("ledger_id"),
                    F.concat(F.lit("name "), (F.col("id") % 20000).cast("string")).alias("name"),
                    F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 366).cast("int")).alias("date"),
                    ((F.col("id") * 7919) % 100000 / 100).cast("decimal(18,2)").alias("amount")))
    names = approx.approx_distinct_names(rows).first()
    assert names["rows"] == 60000
    assert abs(names["names"] - 20000) <= 0.05 * 20000
    q = approx.approx_daily_spend_quantiles(rows).first()
    totals = sorted(r["t"] for r in rows.groupBy("date").agg(F.sum("amount").alias("t")).collect())
    n = len(totals)
    assert q["days"] == n == 366
    for frac, col in ((0.5, "median"), (0.9, "p90")):
        k = math.ceil(frac * n)
        positions = [i + 1 for i, v in enumerate(totals) if v == q[col]]
        assert positions and min(abs(p - k) for p in positions) <= 0.01 * n
