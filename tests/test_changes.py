"""Inserts, edits, deletes and versioned writes on hand-built batches."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake import schema as S
from ledgerlake.operators import changes
from ledgerlake.plans import changes as jobs
from ledgerlake.plans import receipts as receipt_jobs
from ledgerlake.plans import replay
from ledgerlake.plans.replay import read_replayed_version, replay_batches
from ledgerlake.sources import versions
from tests.builders import d, golden

UTC = dt.timezone.utc


def inserts(spark, rows):
    full = []
    for r in rows:
        base = {"submitted_at": dt.datetime(2024, 3, 1, 12, tzinfo=UTC), "notes": None,
                "date": dt.datetime(2024, 3, 5, 23, 30, tzinfo=UTC), "category": "🍔 Alimentação"}
        base.update(r)
        if base.get("amount") is not None:
            base["amount"] = Decimal(str(base["amount"]))
        full.append(tuple(base.get(f.name) for f in S.EXPENSE_INSERTS.fields))
    return spark.createDataFrame(full, S.EXPENSE_INSERTS)


def edits(spark, rows):
    full = []
    for r in rows:
        base = {"edited_at": dt.datetime(2024, 3, 1, tzinfo=UTC), "notes": "", "is_paid": False,
                "date": d("2024-01-05"), "category": "Energia", "name": "n", "amount": Decimal("1")}
        base.update(r)
        if base.get("amount") is not None:
            base["amount"] = Decimal(str(base["amount"]))
        full.append(tuple(base.get(f.name) for f in S.EXPENSE_EDITS.fields))
    return spark.createDataFrame(full, S.EXPENSE_EDITS)


def test_insert_is_idempotent_and_cleans(spark):
    g = golden(spark)
    batch = inserts(spark, [
        {"batch_id": 1, "ledger_id": 1, "request_id": "a", "name": "Lunch", "amount": 12.5},
        {"batch_id": 2, "ledger_id": 1, "request_id": "a", "name": "Lunch", "amount": 12.5},
        {"batch_id": 1, "ledger_id": 1, "request_id": "b", "name": "", "amount": 0},
        {"batch_id": 1, "ledger_id": 2, "request_id": "a", "name": " ", "amount": 0.01, "category": None},
    ])
    first = changes.add_expenses(g, batch)
    assert first.appended.count() == 2
    assert {(r["ledger_id"], r["request_id"], r["error"]) for r in first.rejected.collect()} == {
        (1, "b", "name_required")}
    row = first.accepted.where("ledger_id = 1").first()
    assert (row["category"], row["date"], row["notes"], row["is_paid"], row["payment_date"]) == (
        "Alimentação", d("2024-03-05"), "", False, None)
    assert len(row["id"]) == 24 and all(c in "0123456789abcdef" for c in row["id"])
    again = changes.add_expenses(first.ledger, batch)
    assert again.appended.count() == 0
    assert again.ledger.count() == first.ledger.count() == 17


def test_edits_follow_highest_seq_and_latest_attachment(spark):
    g = golden(spark)
    batch = edits(spark, [
        {"seq": 1, "ledger_id": 1, "id": "02", "name": "old", "attachment_name": "a.pdf",
         "attachment_type": "application/pdf", "attachment_data": b"%PDF"},
        {"seq": 2, "ledger_id": 1, "id": "02", "name": "new", "category": "⚡ Energia", "is_paid": False,
         "payment_date": d("2024-01-20"), "amount": 0},
        {"seq": 2, "ledger_id": 1, "id": "02", "name": "new", "category": "⚡ Energia", "is_paid": False,
         "payment_date": d("2024-01-20"), "amount": 0},
        {"seq": 3, "ledger_id": 1, "id": "02", "amount": -5},
        {"seq": 4, "ledger_id": 1, "id": "99"},
        {"seq": 5, "ledger_id": 2, "id": "02"},
        {"seq": 6, "ledger_id": 1, "id": "04", "amount": None},
    ])
    result = changes.edit_expenses(g, batch)
    rows = {r["id"]: r for r in result.ledger.where("ledger_id = 1").collect()}
    e = rows["02"]
    assert (e["name"], e["amount"], e["category"], e["payment_date"]) == ("new", Decimal("0.00"), "Energia", None)
    assert (e["attachment_name"], bytes(e["attachment_data"])) == ("a.pdf", b"%PDF")
    assert rows["04"]["name"] == "Water"
    assert result.ledger.count() == 15
    assert {(r["seq"], r["reason"]) for r in result.rejected.collect()} == {
        (3, "negative_amount"), (4, "unknown_expense"), (5, "unknown_expense"), (6, "null_amount")}
    latest = changes.latest_edit_per_expense(g, batch).collect()
    assert [(r["id"], r["edits"], r["winning_seq"], r["attachment_seq"]) for r in latest] == [("02", 2, 2, 1)]


def test_deletes_match_exactly_and_count_once(spark):
    g = golden(spark)
    reqs = spark.createDataFrame(
        [(1, "01", dt.datetime(2024, 1, 1, tzinfo=UTC))] * 2 + [(1, "99", dt.datetime(2024, 1, 1, tzinfo=UTC)),
                                                               (2, "01", dt.datetime(2024, 1, 1, tzinfo=UTC))],
        S.EXPENSE_DELETES)
    assert changes.delete_expenses(g, reqs).count() == 14
    counts = {r["ledger_id"]: r["removed"] for r in changes.deleted_count(g, reqs).collect()}
    assert counts == {1: 1, 2: 0}


def test_apply_changes_summary(spark):
    g = golden(spark)
    ins = inserts(spark, [{"batch_id": 1, "ledger_id": 5, "request_id": "r", "name": "New", "amount": 10}])
    eds = edits(spark, [{"seq": 1, "ledger_id": 1, "id": "01", "amount": 10}])
    dels = spark.createDataFrame([(1, "01", dt.datetime(2024, 1, 1, tzinfo=UTC))], S.EXPENSE_DELETES)
    result = changes.apply_changes(g, ins, eds, dels)
    s = {r["ledger_id"]: r for r in result.summary.collect()}
    assert (s[1]["rows_before"], s[1]["edited"], s[1]["deleted"], s[1]["rows_after"]) == (7, 1, 1, 6)
    assert s[1]["amount_after"] == Decimal("2650.00")
    assert (s[5]["rows_before"], s[5]["inserted"], s[5]["rows_after"], s[5]["amount_after"]) == (
        0, 1, 1, Decimal("10.00"))
    assert result.ledger.count() == 15


def test_written_version_drops_emptied_month(spark, scratch):
    g = golden(spark)
    root = f"{scratch}/ledger"
    versions.commit_next(g, root)
    assert versions.read_latest(spark, root).where("year = 2024 AND month = 6").count() == 1
    after = g.where(F.col("id") != "15")
    back = versions.commit_next(after, root)
    assert back.where("year = 2024 AND month = 6").count() == 0
    assert versions.latest_commit(spark, root)[0] == 2
    assert back.count() == 14


def test_uncommitted_version_is_invisible(spark, scratch):
    g = golden(spark)
    root = f"{scratch}/ledger"
    versions.commit_next(g, root)
    # a version whose data was written but whose commit never happened
    versions.with_period_columns(g.limit(3)).write.parquet(f"{root}/v000000002-stopped")
    assert versions.latest_commit(spark, root)[0] == 1
    assert versions.read_latest(spark, root).count() == 15
    assert versions.next_version(spark, root) == 2


def test_replay_resumes_after_last_committed_batch(spark, scratch):
    g = golden(spark)
    batch = inserts(spark, [
        {"batch_id": 1, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
        {"batch_id": 2, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
        {"batch_id": 2, "ledger_id": 1, "request_id": "b", "name": "B", "amount": 2},
        {"batch_id": 3, "ledger_id": 1, "request_id": "c", "name": None, "amount": 2},
    ])
    root = f"{scratch}/replay"
    replay_batches(g, batch.where("batch_id = 1"), root)
    out = {r["batch_id"]: r for r in replay_batches(g, batch, root).collect()}
    assert [(b, out[b]["accepted"], out[b]["rejected"], out[b]["rows_after"]) for b in (1, 2, 3)] == [
        (1, 1, 0, 16), (2, 1, 0, 17), (3, 0, 1, 17)]
    assert out[3]["amount_after"] == Decimal("5613.00")  # 5610 stored + 1 + 2
    assert read_replayed_version(spark, g, root, 2).count() == 17
    assert read_replayed_version(spark, g, root, 1).count() == 16


def test_replay_goes_on_after_a_stop_between_batches(spark, small_dir, scratch, monkeypatch):
    commit, committed = replay.commit_record, []

    def stop_after_two(*record):
        if len(committed) == 2:
            raise KeyboardInterrupt
        committed.append(record[2])
        commit(*record)

    whole = replay.ledger_batch_replay(spark, small_dir, f"{scratch}/whole").collect()
    monkeypatch.setattr(replay, "commit_record", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        replay.ledger_batch_replay(spark, small_dir, f"{scratch}/stopped")
    monkeypatch.setattr(replay, "commit_record", lambda *record: committed.append(record[2]) or commit(*record))
    resumed = replay.ledger_batch_replay(spark, small_dir, f"{scratch}/stopped").collect()
    assert sorted(resumed) == sorted(whole) and len(set(committed)) == len(committed) == len(whole)
    root, = glob.glob(f"{scratch}/stopped/replay-*")
    last = max(resumed)
    stored = spark.read.parquet(f"{small_dir}/expenses.parquet")
    assert read_replayed_version(spark, stored, root, last["batch_id"]).count() == last["rows_after"]


def test_late_batch_adds_no_submission_twice(spark, scratch):
    g, root = golden(spark), f"{scratch}/replay"
    rows = [{"batch_id": 5, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
            {"batch_id": 3, "ledger_id": 1, "request_id": "a", "name": "A", "amount": 1},
            {"batch_id": 3, "ledger_id": 1, "request_id": "b", "name": "B", "amount": 2}]
    replay_batches(g, inserts(spark, rows[:1]), root)
    out = {r["batch_id"]: (r["accepted"], r["rows_after"]) for r in replay_batches(g, inserts(spark, rows), root).collect()}
    assert out == {3: (1, 16), 5: (1, 17)}
    assert read_replayed_version(spark, g, root, 5).count() == 17


def test_second_writer_of_a_version_fails(spark, scratch):
    g, root = golden(spark), f"{scratch}/ledger"
    versions.write_version(g, root, 1)
    with pytest.raises(versions.AlreadyCommitted):
        versions.write_version(g.limit(1), root, 1)
    assert versions.read_latest(spark, root).count() == 15


def test_change_jobs_commit_side_outputs_with_the_version(spark, small_dir, scratch):
    summary = jobs.ledger_change_apply(spark, small_dir, warehouse=scratch)
    assert summary.count() > 0
    for name in ("summary", "rejected_inserts", "rejected_edits"):
        assert versions.read_side(spark, f"{scratch}/ledger_changes", name) is not None
    # hidden side folders never show up as ledger rows
    ledger_rows = versions.read_latest(spark, f"{scratch}/ledger_changes").count()
    assert ledger_rows == summary.agg(F.sum("rows_after")).first()[0]
    jobs.delete_expenses_batch(spark, small_dir, warehouse=scratch)
    removed = versions.read_side(spark, f"{scratch}/ledger_after_deletes", "removed")
    assert removed.columns == ["ledger_id", "removed"]
    receipt_jobs.receipt_folder_ingest(spark, small_dir, warehouse=scratch)
    unattached = versions.read_side(spark, f"{scratch}/ledger_with_receipts", "unattached")
    assert set(r["outcome"] for r in unattached.collect()) <= {"unsupported", "no_expense"}


def test_replay_of_no_batches_is_empty(spark, scratch):
    out = replay_batches(golden(spark), inserts(spark, []), f"{scratch}/replay")
    assert out.count() == 0 and out.columns == ["batch_id", "accepted", "rejected", "rows_after", "amount_after"]


def test_empty_change_batches_keep_the_ledger(spark):
    g = golden(spark)
    result = changes.apply_changes(g, inserts(spark, []), edits(spark, []),
                                   spark.createDataFrame([], S.EXPENSE_DELETES))
    assert result.ledger.count() == 15
    s = {r["ledger_id"]: (r["rows_before"], r["rows_after"], r["edited"]) for r in result.summary.collect()}
    assert s == {1: (7, 7, 0), 2: (3, 3, 0), 3: (4, 4, 0), 4: (1, 1, 0)}
