"""Receipts read from a real folder with Spark's binaryFile source."""

import datetime as dt
import os
from decimal import Decimal

from ledgerlake.sources import receipts
from tests.builders import d, ledger


def write(root, rel, data, mtime):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_folder_ingest_and_outcomes(spark, scratch):
    t0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc).timestamp()
    write(scratch, "1/e1/old.pdf", b"%PDF-old", t0)
    write(scratch, "1/e1/NEW SCAN.JPEG", b"\xff\xd8new", t0 + 60)
    write(scratch, "1/e1/notes.txt", b"text", t0 + 120)
    write(scratch, "1/e2/b.png", b"\x89PNG-b", t0)
    write(scratch, "1/e2/a.png", b"\x89PNG-a", t0)
    write(scratch, "1/e3/photo.heic", b"heic", t0)
    write(scratch, "2/e1/x.pdf", b"%PDF", t0)
    expenses = ledger(spark, [
        {"ledger_id": 1, "id": "e1", "name": "A", "amount": 1, "date": d("2024-05-01")},
        {"ledger_id": 1, "id": "e2", "name": "B", "amount": 2, "date": d("2024-05-01"),
         "attachment_name": "kept.pdf", "attachment_type": "application/pdf", "attachment_data": b"%PDF"},
        {"ledger_id": 1, "id": "e3", "name": "C", "amount": Decimal("3"), "date": d("2024-05-01")},
    ])
    files = receipts.read_receipt_folder(spark, scratch)
    got = {r["id"]: r for r in receipts.attach_receipts(expenses, files).collect()}
    assert (got["e1"]["attachment_name"], got["e1"]["attachment_type"], bytes(got["e1"]["attachment_data"])) == (
        "NEW SCAN.JPEG", "image/jpeg", b"\xff\xd8new")
    assert (got["e2"]["attachment_name"], bytes(got["e2"]["attachment_data"])) == ("a.png", b"\x89PNG-a")
    assert got["e3"]["attachment_name"] is None
    outcomes = {os.path.basename(r["path"]): r["outcome"]
                for r in receipts.receipt_outcomes(expenses, files).collect()}
    assert outcomes == {"old.pdf": "superseded", "NEW SCAN.JPEG": "attached", "notes.txt": "unsupported",
                        "b.png": "superseded", "a.png": "attached", "photo.heic": "unsupported",
                        "x.pdf": "no_expense"}


def test_paths_outside_the_layout_have_no_expense(spark):
    expenses = ledger(spark, [{"ledger_id": 1, "id": "e1", "name": "A", "amount": 1, "date": d("2024-05-01")}])
    t = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([
        ("file:/landing/receipts/loose.pdf", t, 1, b"x"),
        ("file:/landing/receipts/abc/e1/scan.pdf", t, 1, b"x"),
        ("file:/landing/receipts/1/e1/noextension", t, 1, b"x"),
    ], "path string, modificationTime timestamp, length long, content binary")
    got = {r["path"].rsplit("/", 1)[1]: r["outcome"] for r in receipts.receipt_outcomes(expenses, files).collect()}
    assert got == {"loose.pdf": "no_expense", "scan.pdf": "no_expense", "noextension": "unsupported"}
    assert receipts.attach_receipts(expenses, files).first()["attachment_name"] is None
