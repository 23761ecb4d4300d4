"""One ledger changed by several steps and writers. The expenses are made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerlake import schema as S
from ledgerlake.plans import live as jobs
from ledgerlake.sources import live

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def expense(id_, month, amount="10.00"):
    return (id_, 1, "Bread", Decimal(amount), dt.date(2024, month, 3), "Outros", "", False, None, None, None, None)


def start(spark, root):
    stored = spark.createDataFrame([expense("a", 1), expense("b", 2), expense("c", 3)], S.EXPENSES)
    live.append(spark, root, "stored", lambda _: (stored, {}))


def deletion(spark, id_):
    return spark.createDataFrame([(1, id_, DAY)], S.EXPENSE_DELETES)


def files(ledger):
    return set(ledger.inputFiles())


def test_steps_build_on_each_other_and_leave_other_months_alone(spark, scratch):
    start(spark, scratch)
    before = files(live.read_ledger(spark, scratch))
    inserts = spark.createDataFrame(
        [(1, DAY, 1, "r1", "Milk", Decimal("4.00"), DAY, None, None, None, None, None),
         (1, DAY, 1, "r2", "", Decimal("4.00"), DAY, None, None, None, None, None)], S.EXPENSE_INSERTS)
    jobs.insert_expenses(scratch, "insert", inserts)
    assert before < files(live.read_ledger(spark, scratch))
    edits = spark.createDataFrame(
        [(1, DAY, 1, "a", "Cake", Decimal("7.00"), dt.date(2024, 2, 9), None, "", False, None, None, None, None)], S.EXPENSE_EDITS)
    jobs.edit_expenses(scratch, "edit", edits)
    jobs.delete_expenses(scratch, "delete", deletion(spark, "c"))
    ledger = live.read_ledger(spark, scratch)
    assert sorted((r.name, r.month, r.amount) for r in ledger.collect()) == [
        ("Bread", 2, Decimal("10.00")), ("Cake", 2, Decimal("7.00")), ("Milk", 5, Decimal("4.00"))]
    assert len(before & files(ledger)) == 1  # February was never rewritten
    assert [r.request_id for r in live.read_side_output(spark, scratch, "insert", "rejected").collect()] == ["r2"]
    jobs.delete_expenses(scratch, "delete", deletion(spark, "b"))  # a committed step isn't repeated
    assert files(live.read_ledger(spark, scratch)) == files(ledger)


def test_a_writer_that_comes_second_starts_again_from_the_first_ones_ledger(spark, scratch):
    start(spark, scratch)
    calls = []

    def new_rows(ledger):
        calls.append(ledger.count())
        if len(calls) == 1:  # meanwhile another writer commits
            jobs.delete_expenses(scratch, "other writer", deletion(spark, "a"))
        return spark.createDataFrame([expense("d", 4)], S.EXPENSES), {}

    live.append(spark, scratch, "own", new_rows)
    assert calls == [3, 2]
    assert sorted(r.id for r in live.read_ledger(spark, scratch).collect()) == ["b", "c", "d"]


def test_a_ledger_can_lose_all_its_expenses(spark, scratch):
    start(spark, scratch)
    for id_ in "abc":
        jobs.delete_expenses(scratch, id_, deletion(spark, id_))
    assert live.read_ledger(spark, scratch).count() == 0
    assert live.read_ledger(spark, scratch, "unknown") is None
