"""Months and years at the edges, written versions, and the month's side tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import approx, filters
from ledgerlake.plans import annual, reports
from ledgerlake.sources import exports, versions
from ledgerlake.sources.tables import read_expenses


def test_the_last_year_has_all_its_days(spark):
    days = [dt.date(9999, 12, 31), dt.date(9999, 12, 1), dt.date(9999, 11, 30), None]
    ledger = spark.createDataFrame([(d,) for d in days], "date date")
    assert filters.filter_month(ledger, 12, 9999).count() == 2
    assert filters.filter_year(ledger, 9999).count() == 3


def test_a_period_reads_only_its_folders(spark, small_dir, scratch):
    written = versions.commit_next(read_expenses(spark, small_dir), scratch)
    month = filters.filter_month(written, 3, 2024)
    assert month.count() == filters.filter_month(read_expenses(spark, small_dir), 3, 2024).count() > 0
    plan = month._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year" in pruned and "month" in pruned


def test_small_groups_count_every_name(spark):
    rows = spark.range(0, 200 * 100).select(
        (F.col("id") % 200).alias("ledger_id"), F.lit("2024-01-01").cast("date").alias("date"),
        F.when(F.col("id") < 200, "").otherwise(F.concat(F.lit("n"), F.col("id").cast("string"))).alias("name"))
    assert [r["names"] for r in approx.approx_distinct_names(rows).select("names").distinct().collect()] == [100.0]


def test_export_lines_must_be_one_object(spark):
    # made-up export lines
    one = '{"_id":{"$oid":"a"},"amount":1}'
    lines = [one, one + " trailing", one + one, one + ",0", "[" + one + "]",
             '{"_id":{"$oid":"b"},"amount":1,"amount":2}', "null", one[:-3]]
    docs = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    valid = [r["line_no"] for r in exports.parse_lines(docs).where("valid").orderBy("line_no").collect()]
    assert valid == [0, 5]


def test_raw_amount_is_the_top_level_one(spark):
    line = '{"meta":{"amount":7},"amount":12.50}'  # made up for the test
    docs = spark.createDataFrame([("f", 1, line)], "source_file string, line_no long, line string")
    assert exports.amount_parse(docs).select("raw", "amount").collect() == [("12.50", Decimal("12.50"))]


def test_a_missing_column_fails(spark, small_dir, scratch):
    read_expenses(spark, small_dir).withColumnRenamed("amount", "value").write.parquet(f"{scratch}/expenses.parquet")
    with pytest.raises(ValueError, match="amount"):
        read_expenses(spark, scratch)


def test_period_summary_writes_its_details(spark, small_dir, scratch):
    summary = reports.period_summary(spark, small_dir, 3, 2024, output=f"{scratch}/march")
    rows = summary.agg(F.sum("expense_count"), F.sum("total")).first()
    for name in ("category_totals", "day_totals"):
        assert spark.read.parquet(f"{scratch}/march/{name}").agg(F.sum("total")).first()[0] == rows[1]
    assert spark.read.parquet(f"{scratch}/march/statement").count() == rows[0]


def test_annual_jobs_take_one_year(spark, small_dir):
    whole = annual.annual_report(spark, small_dir).where("year = 2023")
    chosen = annual.annual_report(spark, small_dir, year=2023)
    assert chosen.count() > 0 and chosen.exceptAll(whole).count() == 0 == whole.exceptAll(chosen).count()
