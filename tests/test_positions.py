"""Skew-safe positions against a plain window, with one very large group."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.positions import ordered_positions
from ledgerlake.plans import reports
from tests.helpers import assert_same, duck


def test_positions_match_row_number(spark):
    random.seed(7)
    rows = []
    for i in range(4000):
        ledger = 1 if i % 3 else random.randint(2, 40)   # ledger 1 holds two thirds of the rows
        date = None if i % 97 == 0 else f"2024-{random.randint(1, 12):02d}-{random.randint(1, 28):02d}"
        rows.append((ledger, f"{i:06x}", date))
    df = spark.createDataFrame(rows, "ledger_id long, id string, d string").withColumn("date", F.to_date("d"))
    order = [F.col("date").desc_nulls_last(), F.col("id").asc()]
    got = ordered_positions(df, ["ledger_id"], order, num_partitions=7)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("ledger_id").orderBy(*order)))
    assert pairs(got) == pairs(want)


def pairs(df):
    return sorted((r["id"], r["position"]) for r in df.select("id", "position").collect())


def test_hot_group_spreads_over_tasks(spark):
    df = spark.range(0, 20000).select(F.lit(1).cast("long").alias("ledger_id"), F.col("id").alias("k"))
    ranked = ordered_positions(df, ["ledger_id"], [F.col("k").desc()], num_partitions=8)
    per_task = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1
    assert ranked.where("position = 1").first()["k"] == 19999
    assert ranked.agg(F.max("position")).first()[0] == 20000


def test_positions_hold_when_range_bounds_are_sampled(spark, scratch):
    # One large file, so the range bounds come from a random sample of its rows
    # rather than from every row, and a payload column that only the output needs,
    # so the per-task counts are planned over fewer columns than the rows.
    (spark.range(0, 120000, numPartitions=4)
     .select((F.col("id") % 5).alias("ledger_id"), F.sha2(F.col("id").cast("string"), 256).alias("id"),
             F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("date"),
             F.col("id").cast("string").alias("payload"))
     .coalesce(1).write.parquet(f"{scratch}/rows"))
    df = spark.read.parquet(f"{scratch}/rows")
    order = [F.col("date").desc(), F.col("id").asc()]
    got = ordered_positions(df, ["ledger_id"], order, num_partitions=16)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("ledger_id").orderBy(*order)))
    bad = got.join(want.drop("payload"), ["ledger_id", "id"]).where(F.col("position") != F.col("want"))
    assert bad.count() == 0


def test_period_statement_on_the_larger_tables(spark):
    # At this size the range bounds are sampled and the statement's payload columns
    # are pruned differently in the two uses of the numbered rows.
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(reports.period_statement(spark, base), duck(base), reports.MARCH_2024_STATEMENT_SQL)


def test_empty_month_gives_an_empty_statement(spark, small_dir):
    statement = reports.period_statement(spark, small_dir, month=2, year=1990)
    assert statement.count() == 0
    assert statement.columns[:3] == ["ledger_id", "id", "position"]
