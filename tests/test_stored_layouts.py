"""Ledgers stored for joins by key and for reading by page. The expenses are made up."""

from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators import changes
from ledgerlake.sources import pages
from ledgerlake.sources.buckets import bucketed_ledger
from ledgerlake.sources.tables import read_table
from tests.builders import golden
from tests.helpers import rows_of
from tests.test_versions import rows_scanned


def exchanges_above_scan_of(df, table):
    """For every scan of ``table`` in the plan of ``df``: the exchanges between it and the
    nearest join above it."""
    found = []

    def visit(node, above):
        name = node.nodeName()
        if "Join" in name:
            above = []
        elif "Exchange" in name:
            above = [*above, name]
        if table in name:
            found.append(above)
        children = node.children()
        for at in range(children.size()):
            visit(children.apply(at), above)

    plan = df._jdf.queryExecution().executedPlan()
    visit(plan.inputPlan() if "Adaptive" in plan.nodeName() else plan, [])
    return found


def test_changes_meet_a_bucketed_ledger_without_shuffling_it(spark, odd_dir, scratch):
    ledger, edits, deletes = (read_table(spark, odd_dir, name) for name in ("expenses", "expense_edits", "expense_deletes"))
    stored = bucketed_ledger(ledger, "bucketed_for_test", scratch, buckets=6)

    def changed(rows):
        return changes.delete_expenses(changes.edit_expenses(rows, edits).ledger, deletes)

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many changes
    try:
        assert exchanges_above_scan_of(changed(stored), "bucketed_for_test") == [[]]
        assert rows_of(changed(stored)) == rows_of(changed(ledger))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert bucketed_ledger(ledger.limit(0), "bucketed_for_test", scratch).count() == ledger.count()  # written once
    spark.sql("DROP TABLE bucketed_for_test")


def test_a_late_page_reads_only_its_own_part(spark, scratch):
    rest = {f.name: F.lit(None).cast(f.dataType) for f in S.EXPENSES.fields if f.name not in ("id", "ledger_id", "date")}
    ledger = spark.range(40_000).select(
        F.lpad(F.col("id").cast("string"), 24, "0").alias("id"),
        F.when(F.col("id") < 30_000, 1).otherwise(F.col("id")).alias("ledger_id"),
        F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 900).cast("int")).alias("date")).withColumns(rest)
    stored = pages.store_pages(ledger, scratch, "lists")
    page = pages.read_page(stored, 1, 500)
    want = [r["id"] for r in ledger.where("ledger_id = 1").orderBy(F.desc("date"), "id").select("id").collect()][9980:10_000]
    assert [r["id"] for r in page.collect()] == want
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its scan
    try:
        assert rows_scanned(pages.read_page(stored, 1, 500)) <= 4000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert pages.read_page(stored, 1, 1501).count() == 0


def test_short_lists_have_one_page(spark, scratch):
    stored = pages.store_pages(golden(spark), scratch, "lists")
    assert [r["id"] for r in pages.read_page(stored, 3, 1, page_size=3).collect()] == ["14", "13", "11"]
    assert [r["id"] for r in pages.read_page(stored, 3, 2, page_size=3).collect()] == ["12"]
    assert pages.store_pages(golden(spark).limit(0), scratch, "none").count() == 0
