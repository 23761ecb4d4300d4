"""Laws of the jobs that keep stored data in order."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators import repair
from ledgerlake.plans import upkeep
from ledgerlake.sources import archive, receipts, tables, versions
from tests.builders import d, ledger
from tests.helpers import rows_of


def test_repairs_only_what_is_certain(spark):
    labels = ["💧 ÁGUA", "  educação ", "Educação", "🐾 Pets", "", None, "Lazer", "🏖️ viagem", "Luz"]
    expenses = ledger(spark, [{"ledger_id": 1, "id": f"{i:02}", "category": label, "date": d("2024-01-01"),
                               "payment_date": d("2024-01-02"), "is_paid": i % 2 == 0, "attachment_name": name, "attachment_data": data}
                              for i, (label, (name, data)) in enumerate(zip(labels, [
                                  ("a.b.PDF", b"x"), ("a.pdf", b""), ("a.heic", b"x"), (None, b"x"), ("pdf", b"x"),
                                  ("x.Jpg", b"x"), ("a.png", None), ("a.png", b"x"), ("a.", b"x")]))])
    rows = repair.repair_ledger(expenses).orderBy("id").collect()
    assert [r["category"] for r in rows] == ["Água", "Educação", "Educação", "🐾 Pets", "", None, "Lazer", "Viagem", "Luz"]
    assert [r["attachment_type"] for r in rows] == ["application/pdf", None, None, None, None, "image/jpeg", None, "image/png", None]
    assert [r["payment_date"] is None for r in rows] == [i % 2 == 1 for i in range(9)]
    assert rows[0]["repaired"] == ["category", "attachment_type"] and rows[6]["repaired"] == []
    again = repair.repair_ledger(repair.repair_ledger(expenses).drop("repaired"))
    assert again.where(F.size("repaired") > 0).count() == 0


def test_receipts_come_back_from_the_archive(spark, odd_dir, scratch):
    expenses, files = tables.read_expenses(spark, odd_dir), tables.read_table(spark, odd_dir, "receipt_files")
    report, path = archive.archive_receipts(expenses, files, scratch)
    stored = report.count()
    assert rows_of(archive.restore_receipts(spark, scratch, path)) == rows_of(expenses)
    again, _ = archive.archive_receipts(expenses, files, scratch)
    assert again.count() == stored == archive.read_archive(spark, scratch).count()


def test_erasing_again_erases_nothing(spark, odd_dir, scratch):
    first = upkeep.ledger_erase(spark, odd_dir, warehouse=scratch).collect()
    assert all(r["erased"] > 0 for r in first)
    [written] = [name for name in os.listdir(scratch) if name.startswith("erased-")]
    again = upkeep.ledger_erase(spark, f"{scratch}/{written}", warehouse=f"{scratch}/again").collect()
    assert {r["table_name"]: r["rows_before"] for r in again} == {r["table_name"]: r["rows_after"] for r in first}
    assert all(r["erased"] == 0 for r in again)


def test_totals_are_brought_up_to_date_once(spark, odd_dir, scratch):
    first = rows_of(upkeep.monthly_totals_upkeep(spark, odd_dir, scratch))
    assert rows_of(upkeep.monthly_totals_upkeep(spark, odd_dir, scratch)) == first
    table = spark.range(3)
    assert versions.write_once(table, f"{scratch}/once", "a").count() == 3
    assert versions.write_once(spark.range(9), f"{scratch}/once", "a").count() == 3


def test_newest_receipts_are_found_without_their_bytes(spark):
    expenses = ledger(spark, [{"ledger_id": 1, "id": "e1", "date": d("2024-05-01")}])
    at = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([("file:/landing/receipts/1/e1/a.pdf", at, 1, b"x")], S.RECEIPT_FILES)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = receipts.attach_receipts(expenses, files)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert "ShuffledHashJoin" in plan
    for line in plan.splitlines():
        assert not ("Aggregate" in line and ("content" in line or "attachment_data" in line))
