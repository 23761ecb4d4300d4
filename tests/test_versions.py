"""What a written ledger version offers beside its rows."""

from pyspark.sql import functions as F

from ledgerlake.operators import attachments, changes
from ledgerlake.sources import versions
from ledgerlake.sources.tables import read_expenses
from tests.helpers import rows_of


def rows_scanned(df):
    """Rows that the file scan of ``df`` gave, after running it."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_receipts_are_classified_without_their_bytes(spark, odd_dir, scratch):
    ledger = read_expenses(spark, odd_dir)
    path = versions.write_version(ledger, scratch, 1)
    stored = attachments.attachment_classify(versions.read_attachments(spark, path))
    assert "attachment_data" not in stored._jdf.queryExecution().executedPlan().toString()
    assert rows_of(stored) == rows_of(attachments.attachment_classify(ledger))


def test_a_search_reads_only_files_that_hold_the_name(spark, scratch):
    # Names of all months lie in the same range, so their smallest and largest don't help.
    made_up = spark.range(3000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("name"), F.lpad(F.col("id").cast("string"), 24, "0").alias("id"),
        F.lit(1).cast("bigint").alias("ledger_id"), F.lit(5).cast("decimal(18,2)").alias("amount"),
        F.make_date(F.lit(2024), (F.col("id") % 10 + 1).cast("int"), F.lit(1)).alias("date"))
    rest = {"category": "string", "notes": "string", "is_paid": "boolean", "payment_date": "date",
            "attachment_name": "string", "attachment_type": "string", "attachment_data": "binary"}
    ledger = made_up.withColumns({name: F.lit(None).cast(kind) for name, kind in rest.items()})
    stored = versions.commit_next(ledger, scratch)
    name = ledger.where("id = lpad('1234', 24, '0')").first()["name"]
    assert rows_scanned(stored.where(F.col("name") == name).select("id")) <= 600
    found = changes.find_by_name(stored, 1, name).collect()
    assert [(r["id"], r["date"].month) for r in found] == [("1234".zfill(24), 5)]
    assert changes.find_by_name(stored, 2, name).count() == 0
