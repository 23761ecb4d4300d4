"""Reading stored tables with declared schemas."""

import pytest
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.session import shared_dir, warehouse_dir
from ledgerlake.sources.tables import read_expenses


def test_declared_schema_rejects_a_mismatched_file(spark, scratch):
    # amount stored as DOUBLE where DECIMAL(18,2) is declared
    rows = spark.createDataFrame([("a", 1, 12.5)], "id string, ledger_id long, amount double")
    rows.write.parquet(f"{scratch}/expenses.parquet")
    with pytest.raises(Exception):
        read_expenses(spark, scratch).select("amount").collect()


def test_scan_keeps_every_row_and_column(spark, small_dir):
    df = read_expenses(spark, small_dir)
    assert df.schema == S.EXPENSES
    raw = spark.read.parquet(f"{small_dir}/expenses.parquet")
    assert df.count() == raw.count()
    assert df.where(F.col("amount").isNull() | F.col("date").isNull() | F.col("category").isNull()).count() > 0


def test_jobs_write_where_the_session_says(spark, scratch):
    assert warehouse_dir(spark) == shared_dir(spark) + "/warehouse"
    spark.conf.set("spark.ledgerlake.warehouse", scratch + "/")
    try:
        assert warehouse_dir(spark) == scratch
    finally:
        spark.conf.unset("spark.ledgerlake.warehouse")
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
