"""Streams over landing folders the tests fill themselves: restarts and
out-of-order arrival must give the batch result."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators import changes
from ledgerlake.streaming import jobs
from tests.builders import golden
from tests.test_changes import edits, inserts
from tests.test_receipts import write


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_insert_stream_survives_restart(spark, scratch):
    batch = inserts(spark, [
        {"batch_id": 1, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
        {"batch_id": 1, "ledger_id": 1, "request_id": "x", "name": "", "amount": 1},
        {"batch_id": 2, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
        {"batch_id": 2, "ledger_id": 1, "request_id": "b", "name": "B", "amount": 2},
        {"batch_id": 3, "ledger_id": 2, "request_id": "a", "name": "C", "amount": 3,
         "submitted_at": dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)},
    ])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(batch.where("batch_id = 1"), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_insert_ingest(stream, out, ckpt))
    assert jobs.read_ingested(spark, out).count() == 1
    land(batch.where("batch_id = 2"), landing)
    land(batch.where("batch_id = 3"), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_insert_ingest(stream, out, ckpt))
    got = sorted((r["ledger_id"], r["request_id"]) for r in jobs.read_ingested(spark, out).collect())
    assert got == [(1, "a"), (1, "b"), (2, "a")]
    want = changes.add_expenses(golden(spark), batch).accepted
    assert sorted(r["id"] for r in want.collect()) == sorted(r["id"] for r in jobs.read_ingested(spark, out).collect())
    assert [(r["request_id"], r["error"]) for r in jobs.read_ingest_rejects(spark, out).collect()] == [
        ("x", "name_required")]


def test_edit_stream_out_of_order(spark, scratch):
    g = golden(spark)
    batch = edits(spark, [
        {"seq": 9, "ledger_id": 1, "id": "02", "name": "latest"},
        {"seq": 1, "ledger_id": 1, "id": "02", "name": "early", "attachment_name": "a.pdf",
         "attachment_type": "application/pdf", "attachment_data": b"%PDF"},
        {"seq": 9, "ledger_id": 1, "id": "02", "name": "latest"},
        {"seq": 5, "ledger_id": 1, "id": "02", "name": "middle", "amount": -1},
    ])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for seq in (9, 1, 5):
        land(batch.where(F.col("seq") == seq), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_EDITS, max_files_per_trigger=1)
    run(jobs.start_edit_apply(stream, out, ckpt))
    row = jobs.read_edited_ledger(spark, g, out).where("id = '02'").first()
    assert (row["name"], row["attachment_name"]) == ("latest", "a.pdf")
    batch_row = changes.edit_expenses(g, batch).ledger.where("id = '02'").first()
    assert row == batch_row
    assert [(r["seq"], r["reason"]) for r in jobs.read_edit_rejects(spark, g, out).collect()] == [
        (5, "negative_amount")]


def test_monthly_totals_take_back_a_late_better_delivery(spark, scratch):
    utc = dt.timezone.utc
    batch = inserts(spark, [
        {"batch_id": 2, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 5,
         "date": dt.datetime(2024, 4, 1, tzinfo=utc)},
        {"batch_id": 1, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 7,
         "date": dt.datetime(2024, 3, 1, tzinfo=utc)},
        {"batch_id": 1, "ledger_id": 1, "request_id": "b", "name": "B", "amount": 1,
         "date": dt.datetime(2024, 3, 2, tzinfo=utc)},
        {"batch_id": 3, "ledger_id": 1, "request_id": "c", "name": "C", "amount": 2,
         "date": dt.datetime(2024, 4, 2, tzinfo=utc)},
        {"batch_id": 1, "ledger_id": 1, "request_id": "c", "name": "C", "amount": None,
         "date": dt.datetime(2024, 4, 2, tzinfo=utc)},
    ])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for b in (2, 3):
        land(batch.where(F.col("batch_id") == b), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_monthly_totals(stream, out, ckpt))
    land(batch.where(F.col("batch_id") == 1), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_monthly_totals(stream, out, ckpt))
    got = {(r["year"], r["month"]): (r["total"], r["submissions"])
           for r in jobs.read_monthly_totals(spark, out).collect()}
    assert got == {(2024, 3): (Decimal("8.00"), 2)}


def test_receipt_stream_keeps_newest_file(spark, scratch):
    g = golden(spark)
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([
        ("file:/landing/receipts/1/02/new.pdf", t + dt.timedelta(hours=1), 4, b"%new"),
        ("file:/landing/receipts/1/02/old.png", t, 4, b"%old"),
        ("file:/landing/receipts/9/zz/orphan.pdf", t, 1, b"x"),
    ], S.RECEIPT_FILES)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for name in ("new.pdf", "old.png", "orphan.pdf"):
        land(files.where(F.col("path").endswith(name)), landing)
    stream = jobs.read_stream_table(spark, landing, S.RECEIPT_FILES, max_files_per_trigger=1)
    run(jobs.start_receipt_ingest(stream, out, ckpt))
    row = jobs.read_receipted_ledger(spark, g, out).where("id = '02'").first()
    assert (row["attachment_name"], bytes(row["attachment_data"])) == ("new.pdf", b"%new")
    assert [r["id"] for r in jobs.read_unmatched_receipts(spark, g, out).collect()] == ["zz"]


def test_export_stream_reads_json_lines_files(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    # made-up export documents
    with open(f"{folder}/one.jsonl", "w") as f:
        f.write('{"_id":{"$oid":"c1"},"amount":"3,50","date":"2024-02-01"}\n{"_id":{"$oid":"c2"},"amount":\n')
    docs = jobs.read_export_stream(spark, folder)
    run(jobs.start_export_import(docs, f"{scratch}/out", f"{scratch}/ckpt"))
    got = jobs.read_imported_ledger(spark, f"{scratch}/out").collect()
    assert [(r["id"], r["amount"]) for r in got] == [("c1", Decimal("3.50"))]
    q = jobs.read_quarantine(spark, f"{scratch}/out").collect()
    assert [r["line_no"] for r in q] == [2]


def test_receipt_stream_from_a_real_folder(spark, scratch):
    g = golden(spark)
    t0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc).timestamp()
    folder = f"{scratch}/landing"
    write(folder, "1/02/first.PDF", b"%PDF-1", t0)
    write(folder, "1/02/second.png", b"\x89PNG", t0 + 10)
    stream = jobs.read_receipt_stream(spark, folder)
    run(jobs.start_receipt_ingest(stream, f"{scratch}/out", f"{scratch}/ckpt"))
    rows = {r["id"]: r for r in jobs.read_receipted_ledger(spark, g, f"{scratch}/out").collect()}
    assert (rows["02"]["attachment_name"], rows["02"]["attachment_type"]) == ("second.png", "image/png")
    assert bytes(rows["02"]["attachment_data"]) == b"\x89PNG"


def test_insert_stream_late_better_delivery_wins(spark, scratch):
    batch = inserts(spark, [
        {"batch_id": 2, "ledger_id": 1, "request_id": "a", "name": "A", "amount": None},
        {"batch_id": 1, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 4},
        {"batch_id": 1, "ledger_id": 1, "request_id": "b", "name": "B", "amount": 1},
        {"batch_id": 3, "ledger_id": 1, "request_id": "b", "name": "", "amount": 1},
    ])
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(batch.where("batch_id = 2"), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_insert_ingest(stream, out, ckpt))
    assert [r["request_id"] for r in jobs.read_ingest_rejects(spark, out).collect()] == ["a"]
    land(batch.where("batch_id = 1"), landing)
    land(batch.where("batch_id = 3"), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1)
    run(jobs.start_insert_ingest(stream, out, ckpt))
    got = {r["request_id"]: r["amount"] for r in jobs.read_ingested(spark, out).collect()}
    assert got == {"a": Decimal("4.00"), "b": Decimal("1.00")}
    assert jobs.read_ingest_rejects(spark, out).count() == 0


def test_monthly_totals_of_tied_deliveries_in_any_order(spark, scratch):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    tied = [{"batch_id": 1, "submitted_at": at, "date": at, "ledger_id": 1, "request_id": "r", "name": name, "amount": amount}
            for name, amount in (("b", 5), ("a", 100), ("", 1), ("a", 200), ("a", None))]
    batch = inserts(spark, tied)
    for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [1, 0, 3, 4, 2]):
        run_dir = f"{scratch}/{''.join(map(str, order))}"
        for step, at_once in enumerate((order[:2], order[2:])):  # a restart in between
            for place in at_once:
                name, amount = tied[place]["name"], tied[place]["amount"]
                land(batch.where(F.col("name").eqNullSafe(name) & F.col("amount").eqNullSafe(F.lit(amount))), f"{run_dir}/landing")
            stream = jobs.read_stream_table(spark, f"{run_dir}/landing", S.EXPENSE_INSERTS, max_files_per_trigger=1)
            run(jobs.start_monthly_totals(stream, f"{run_dir}/out", f"{run_dir}/ckpt"))
        got = jobs.read_monthly_totals(spark, f"{run_dir}/out").collect()
        assert [tuple(r) for r in got] == [(1, 2024, 3, Decimal("100.00"), 1)]


def test_monthly_totals_share_state_among_submissions(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "_STATE_GROUPS", 3)
    at, large = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), Decimal("9007199254740993.01")
    amounts = [large, None, *range(1, 39)]
    batches = [inserts(spark, [{"batch_id": batch, "submitted_at": at, "date": at, "ledger_id": i % 2, "request_id": f"é{i}",
                                "name": "A", "amount": amount} for i, amount in enumerate(amounts) if i % batch == 0])
               for batch in (3, 1, 2)]  # the second delivery of a submission ranks before the first
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for batch in batches:
        land(batch, landing)
        query = jobs.start_monthly_totals(
            jobs.read_stream_table(spark, landing, S.EXPENSE_INSERTS, max_files_per_trigger=1), out, ckpt)
        run(query)
        assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 3
    got = {r["ledger_id"]: (r["total"], r["submissions"]) for r in jobs.read_monthly_totals(spark, out).collect()}
    assert got == {0: (large + sum(range(1, 39, 2)), 20), 1: (Decimal(sum(range(2, 39, 2))), 19)}


def test_nothing_has_arrived(spark, scratch):
    g = golden(spark)
    assert jobs.read_ingested(spark, f"{scratch}/none").count() == jobs.read_monthly_totals(spark, f"{scratch}/none").count() == 0
    assert jobs.read_after_deletes(spark, g, f"{scratch}/none").count() == g.count()


def test_delete_stream_acts_once_across_restarts(spark, scratch):
    g = golden(spark)
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, "01", t), (1, "01", t), (1, "99", t), (2, "01", t), (1, "01", t), (3, "12", t)], S.EXPENSE_DELETES)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(requests.limit(3), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_DELETES, max_files_per_trigger=1)
    run(jobs.start_delete_apply(stream, out, ckpt))
    assert jobs.read_after_deletes(spark, g, out).count() == 14
    land(requests.where("ledger_id <> 1"), landing)
    stream = jobs.read_stream_table(spark, landing, S.EXPENSE_DELETES, max_files_per_trigger=1)
    run(jobs.start_delete_apply(stream, out, ckpt))
    left = jobs.read_after_deletes(spark, g, out)
    assert sorted(r["id"] for r in changes.delete_expenses(g, requests).collect()) == sorted(
        r["id"] for r in left.collect())
    assert left.count() == 13
