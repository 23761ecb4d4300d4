"""Small hand-built inputs for the tests (made up, not real expenses)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake import schema as S

_DEFAULTS = {"notes": "", "is_paid": False}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.01"))


def ledger(spark, rows: list[dict]):
    full = []
    for r in rows:
        row = {**_DEFAULTS, **r}
        if "amount" in row:
            row["amount"] = money(row["amount"])
        full.append(tuple(row.get(c) for c in S.EXPENSE_COLUMNS))
    return spark.createDataFrame(full, S.EXPENSES)


def golden(spark):
    """A ledger made up for the tests, small enough to check by hand: a gap month
    and a December of the year before (ledger 1), zero months (2), a tie, a NULL
    category and an exact 1.5x day (3), and a rent-only year (4)."""
    rows = [
        (1, "01", "Rent", 1000.00, "2024-01-05", "Aluguel"),
        (1, "02", "Power", 200.00, "2024-01-10", "Energia"),
        (1, "03", "Rent", 1000.00, "2024-02-05", "Aluguel"),
        (1, "04", "Water", 100.00, "2024-02-02", "Água"),
        (1, "05", "Market", 400.00, "2024-02-02", "Alimentação"),
        (1, "06", "Power", 900.00, "2024-04-10", "Energia"),
        (1, "07", "Gift", 50.00, "2023-12-31", "Outros"),
        (2, "08", "Plan", 0.00, "2024-01-15", "Internet"),
        (2, "09", "Plan", 0.00, "2024-02-29", "Internet"),
        (2, "10", "Plan", 60.00, "2024-03-15", "Internet"),
        (3, "11", "Water", 150.00, "2024-01-01", "Água"),
        (3, "12", "Train", 150.00, "2024-01-01", "Viagem"),
        (3, "13", "Film", 100.00, "2024-01-02", "Lazer"),
        (3, "14", "Unknown", 700.00, "2024-01-03", None),
        (4, "15", "Rent", 800.00, "2024-06-01", "Aluguel"),
    ]
    return ledger(spark, [
        {"ledger_id": lid, "id": i, "name": n, "amount": a, "date": d(t), "category": c}
        for lid, i, n, a, t, c in rows])
