"""Backing up a ledger as JSON lines and restoring it. The expenses are made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerlake import schema as S
from ledgerlake.plans import imports
from ledgerlake.sources import exports, versions

ROWS = [
    ("1", 1, ' "Pão"\n\r\t  de\\ló ', Decimal("9999999999999999.99"), dt.date(1, 1, 1), "", "", True, dt.date(9999, 12, 31), "", "", b""),
    ("2", -7, "é é 🏖️", Decimal("-0.01"), dt.date(1582, 10, 10), None, " x ", False, None, None, None, None),
    ("3", 1, None, None, None, "Água", "", False, dt.date(1969, 12, 31), "a.pdf", "application/pdf", bytes(range(256)) * 9),
    ("4", 1, "", Decimal("0.00"), dt.date(2024, 3, 10), "", None, None, None, None, "", None),
]


def test_restored_ledger_equals_the_stored_one_in_any_time_zone(spark, scratch):
    ledger = spark.createDataFrame(ROWS, S.EXPENSES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        exports.export_lines(ledger).write.text(f"{scratch}/backup", lineSep="\n")
        restored = imports.restore_ledger(spark, f"{scratch}/backup", f"{scratch}/restored")
        assert sorted(map(tuple, restored.collect())) == ROWS
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.line for r in exports.export_lines(restored).collect()} == {
        r.line for r in exports.export_lines(ledger).collect()}


def test_dates_beyond_year_9999_stay_on_their_day(spark, scratch):
    ledger = spark.createDataFrame(ROWS[:1], S.EXPENSES).selectExpr(
        *[c if c != "date" else "date'+12024-02-29' as date" for c in S.EXPENSE_COLUMNS])
    exports.export_lines(ledger).write.text(f"{scratch}/backup", lineSep="\n")
    restored = imports.restore_ledger(spark, f"{scratch}/backup", f"{scratch}/restored")
    assert restored.where("date = date'+12024-02-29'").count() == 1


def test_lines_of_split_files_keep_their_numbers(spark, scratch):
    numbers = [f'{{"n":{i},"pad":"{"x" * (i % 50)}"}}' for i in range(1, 2001)]
    numbers[99] = ""
    for name in ("a", "b"):
        spark.createDataFrame([("\n".join(numbers),)], "value string").coalesce(1).write.text(f"{scratch}/in/{name}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        read = exports.read_export_folder(spark, f"{scratch}/in")
        assert read.rdd.getNumPartitions() > 1
        rows = read.selectExpr("source_file", "line_no", "get_json_object(line, '$.n') + 0 as n").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 2 * 1999 and all(r.line_no == r.n for r in rows)


def test_a_cut_off_line_is_quarantined_with_its_number(spark, scratch):
    lines = [r.line for r in exports.export_lines(spark.createDataFrame(ROWS, S.EXPENSES)).collect()]
    lines[1] = lines[1][:40]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/backup")
    assert imports.restore_ledger(spark, f"{scratch}/backup", f"{scratch}/restored").count() == 3
    broken = versions.read_side(spark, f"{scratch}/restored", "quarantine").collect()
    assert [(r.line_no, r.line) for r in broken] == [(2, lines[1])]
