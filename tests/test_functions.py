"""Column expressions on hand-picked values, odd ones included."""

import base64
import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions import (attachment_state, category_clean, category_position, data_uri,
                                  date_label, day_label, expense_label, is_known_category,
                                  money_text, utc_date, with_percent_text)
from ledgerlake.operators.changes import validation_error


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_category_clean(spark):
    values = ["🏖️ Viagem", "x 💧 y", "💧Água", "⚡ Energia", "🏖 Viagem", "Alimentação 💧", "💧  Água",
              "🐾 Pets", None, "💧 ⚡ Energia"]
    assert one_col(spark, values, "string", category_clean) == [
        "Viagem", "x y", "💧Água", "Energia", "🏖 Viagem", "Alimentação 💧", " Água", "🐾 Pets", None, "Energia"]


def test_known_category_and_position(spark):
    nfd = "Água"
    values = ["Água", nfd, "Outros", "aluguel", "Viagem"]
    assert one_col(spark, values, "string", is_known_category) == [True, False, True, False, True]
    assert one_col(spark, values, "string", category_position) == [0, 13, 12, 13, 11]


def test_utc_date_drops_time_of_day(spark):
    utc = dt.timezone.utc
    values = [dt.datetime(2024, 1, 5, 23, 59, 59, tzinfo=utc), dt.datetime(2024, 1, 5, 0, 0, tzinfo=utc), None,
              dt.datetime(1969, 12, 31, 23, 0, tzinfo=utc)]
    assert one_col(spark, values, "timestamp", utc_date) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, dt.date(1969, 12, 31)]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_col(spark, [dt.datetime(2024, 1, 5, 1, 0, tzinfo=dt.timezone.utc)], "timestamp", utc_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 5)]


def test_date_labels(spark):
    values = [dt.date(2024, 1, 5), None]
    assert one_col(spark, values, "date", date_label) == ["05/01/2024", None]
    assert one_col(spark, values, "date", day_label) == ["05/01", None]


def test_money_text(spark):
    values = [Decimal("999.50"), Decimal("1234.50"), Decimal("1234567.89"), Decimal("0"), Decimal("-1234.5"),
              Decimal("9999999999999999.99"), None]
    assert one_col(spark, values, "decimal(18,2)", money_text) == [
        "R$ 999,50", "R$ 1.234,50", "R$ 1.234.567,89", "R$ 0,00", "R$ -1.234,50",
        "R$ 9.999.999.999.999.999,99", None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.decimals(min_value=-10**15, max_value=10**15, places=2, allow_nan=False), min_size=1,
                max_size=20))
def test_money_text_round_trips(spark, values):
    texts = one_col(spark, values, "decimal(18,2)", money_text)
    for v, t in zip(values, texts):
        assert Decimal(t.removeprefix("R$ ").replace(".", "").replace(",", ".")) == v


def exact_percent(total, previous):
    if previous is None or total == previous:
        return "0.00%"
    if previous == 0:
        return None
    hundredths = (Fraction(total) / Fraction(previous) - 1) * 10000
    size = int(abs(hundredths) + Fraction(1, 2))
    return f"{'-' if hundredths < 0 < size else ''}{size // 100}.{size % 100:02d}%"


def percent_texts(spark, pairs):
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)],
                               "i int, total decimal(18,2), previous decimal(18,2)")
    previous = F.coalesce("previous", "total")
    return [r[0] for r in with_percent_text(df, "text", F.col("total"), previous).orderBy("i").select("text").collect()]


def test_percent_text_rounds_the_exact_change(spark):
    pairs = [tuple(map(Decimal, p)) for p in [
        ("242.97", "1400.00"), ("1314.61", "17.60"), ("801", "800"), ("799", "800"), ("5", "0"), ("0", "0"), ("0", "7"),
        ("100000", "100001"), ("10000000", "10000001"), ("9999999999999999.99", "0.01")]] + [(Decimal(3), None)]
    got = percent_texts(spark, pairs)
    assert got[:7] == ["-82.65%", "7369.38%", "0.13%", "-0.13%", None, "0.00%", "-100.00%"]
    assert got == [exact_percent(*pair) for pair in pairs]


money = st.decimals(min_value=0, max_value=10**12, places=2, allow_nan=False)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=1, max_size=30))
def test_percent_text_equals_exact_fractions(spark, pairs):
    assert percent_texts(spark, pairs) == [exact_percent(*pair) for pair in pairs]


def test_time_of_day_is_dropped_in_late_years(spark):
    late = spark.sql("SELECT TIMESTAMP '2500-01-05 23:59:59.999999' AS t, TIMESTAMP '1901-01-05 00:00:00.000001' AS e")
    assert late.select(utc_date(F.col("t")), utc_date(F.col("e"))).first() == (dt.date(2500, 1, 5), dt.date(1901, 1, 5))


def test_expense_label(spark):
    df = spark.createDataFrame(
        [("Luz", Decimal("1234.50"), dt.date(2024, 1, 5), "Energia"),
         (" x ", Decimal("999.50"), dt.date(2024, 12, 31), None),
         (None, Decimal("1"), dt.date(2024, 1, 1), "Outros")],
        "name string, amount decimal(18,2), date date, category string")
    got = [r[0] for r in df.select(expense_label(F.col("name"), F.col("amount"), F.col("date"),
                                                 F.col("category"))).collect()]
    assert got == ["Luz - R$ 1.234,50 - 05/01/2024 (Energia)", " x  - R$ 999,50 - 31/12/2024", None]


def test_validation_first_failure_wins(spark):
    df = spark.createDataFrame([("", Decimal("0")), (" ", Decimal("0.01")), ("x", Decimal("0")),
                                (None, None), ("x", None), ("x", Decimal("-1")), ("x", Decimal("5"))],
                               "name string, amount decimal(18,2)")
    got = [r[0] for r in df.select(validation_error(F.col("name"), F.col("amount"))).collect()]
    assert got == ["name_required", None, "amount_not_positive", "name_required", "amount_not_positive",
                   "amount_not_positive", None]


def test_attachment_state(spark):
    df = spark.createDataFrame(
        [(b"", "application/pdf"), (b"%PDF", None), (b"%PDF", "text/plain"), (None, "image/png"),
         (b"\x89PNG", "image/png"), (b"%PDF", "application/pdf"), (b"%PDF", "IMAGE/PNG"),
         (b"x", "application/pdf+image")],
        "data binary, mime string")
    got = [r[0] for r in df.select(attachment_state(F.col("data"), F.col("mime"))).collect()]
    assert got == ["none", "invalid_type", "unsupported", "none", "image", "pdf", "unsupported", "image"]


def test_data_uri_round_trips_long_payloads(spark):
    payloads = [bytes(range(256)) * 3, b"%PDF-1.4", b"\x00"]
    got = one_col(spark, payloads, "binary", data_uri)
    for raw, uri in zip(payloads, got):
        prefix = "data:application/octet-stream;base64,"
        assert uri.startswith(prefix) and "\n" not in uri and "\r" not in uri
        assert base64.b64decode(uri[len(prefix):]) == raw
