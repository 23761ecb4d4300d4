"""Ragged export lines. The documents are made up for the test."""

import datetime as dt
import glob
from decimal import Decimal

from ledgerlake.plans import imports as jobs
from ledgerlake.sources import exports

UTC = dt.timezone.utc
LINES = [
    '{"_id":{"$oid":"0000000000000000000000a1"},"name":"Water","amount":12.5,'
    '"date":{"$date":"2024-01-05T00:00:00Z"},"category":"Água","notes":"","is_paid":false,'
    '"payment_date":null,"attachment_name":"a.pdf","attachment_type":"application/pdf",'
    '"attachment_data":{"$binary":{"base64":"JVBERg==","subType":"00"}}}',
    '{"_id":{"$oid":"0000000000000000000000a2"},"name":"Vet","amount":"12,50","date":"05/01/2024",'
    '"category":"Pets","payment_date":"n/a"}',
    '{"_id":{"$oid":"0000000000000000000000a3"},"name":"Sofa","amount":"1.234,56","date":"31/02/2024"}',
    '{"_id":{"$oid":"0000000000000000000000a4"},"ledger_id":7,"name":"Metr\\u00f4","amount":1232.0,'
    '"date":{"$date":"2024-08-03T23:30:00Z"},"is_paid":true,"payment_date":"2024-08-10"}',
    '{"_id":{"$oid":"0000000000000000000000a5"},"amount":null,"date":"2024-1-5","notes":null}',
    '{"_id":{"$oid":"0000000000000000000000a1"},"name":"Water again","amount":13,',
    '{"_id":"0000000000000000000000a6","amount":1}',
    '[1,2,3]',
]


def docs(spark, lines, exported_at=dt.datetime(2024, 9, 1, tzinfo=UTC), source="export/a.jsonl"):
    return spark.createDataFrame([(source, i + 1, exported_at, line) for i, line in enumerate(lines)],
                                 "source_file string, line_no long, exported_at timestamp, line string")


def test_typed_documents(spark):
    got = {r["id"]: r for r in exports.import_ledger(docs(spark, LINES)).collect()}
    assert set(got) == {f"0000000000000000000000a{i}" for i in range(1, 6)}
    a1, a2, a3, a4, a5 = (got[f"0000000000000000000000a{i}"] for i in range(1, 6))
    assert (a1["amount"], a1["date"], bytes(a1["attachment_data"]), a1["errors"]) == (
        Decimal("12.50"), dt.date(2024, 1, 5), b"%PDF", [])
    assert (a2["amount"], a2["date"], a2["category"], a2["notes"], a2["is_paid"], a2["payment_date"],
            a2["errors"], a2["ledger_id"]) == (Decimal("12.50"), dt.date(2024, 1, 5), "Pets", "", False, None,
                                               [], 0)
    assert (a3["amount"], a3["date"], a3["category"], a3["errors"]) == (None, None, None, ["bad_amount", "bad_date"])
    assert (a4["name"], a4["amount"], a4["date"], a4["payment_date"], a4["ledger_id"], a4["is_paid"]) == (
        "Metrô", Decimal("1232.00"), dt.date(2024, 8, 3), dt.date(2024, 8, 10), 7, True)
    assert (a5["amount"], a5["notes"], a5["errors"]) == (None, "", ["bad_date"])


def test_quarantine_and_error_summary(spark):
    d = docs(spark, LINES)
    assert sorted(r["line_no"] for r in exports.quarantine(d).collect()) == [6, 7, 8]
    s = exports.import_error_summary(d).first()
    assert (s["lines"], s["invalid"], s["bad_amount"], s["bad_date"]) == (8, 3, 1, 2)


def test_amount_readings_keep_raw_text(spark):
    got = {r["line_no"]: (r["raw"], r["amount"]) for r in exports.amount_parse(docs(spark, LINES)).collect()}
    assert got == {1: ("12.5", Decimal("12.50")), 2: ('"12,50"', Decimal("12.50")), 3: ('"1.234,56"', None),
                   4: ("1232.0", Decimal("1232.00")), 5: ("null", None), 7: ("1", Decimal("1.00"))}


def test_latest_export_wins(spark):
    older = docs(spark, ['{"_id":{"$oid":"b1"},"amount":1,"date":"2024-01-01"}'],
                 dt.datetime(2024, 1, 1, tzinfo=UTC), "export/z.jsonl")
    newer = docs(spark, ['{"_id":{"$oid":"b1"},"amount":2,"date":"2024-01-01"}'],
                 dt.datetime(2024, 2, 1, tzinfo=UTC), "export/a.jsonl")
    same_time = docs(spark, ['{"_id":{"$oid":"b1"},"amount":3,"date":"2024-01-01"}'],
                     dt.datetime(2024, 2, 1, tzinfo=UTC), "export/b.jsonl")
    assert exports.import_ledger(older.union(newer)).first()["amount"] == Decimal("2.00")
    assert exports.import_ledger(older.union(newer).union(same_time)).first()["amount"] == Decimal("3.00")


def test_import_job_writes_quarantine_and_ledger(spark, odd_dir, scratch):
    ledger = jobs.ledger_import_export(spark, odd_dir, warehouse=scratch)
    run = glob.glob(f"{scratch}/import-*")
    assert len(run) == 1
    quarantined = spark.read.parquet(f"{run[0]}/quarantine")
    summary = jobs.import_error_summary(spark, odd_dir).agg({"invalid": "sum"}).first()[0]
    assert quarantined.count() == summary > 0
    assert ledger.count() == ledger.select("id").distinct().count()
