"""Edge cases of the column expressions.

Descriptions here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrearage.functions import (ageing_band, commission, document_type, due_date_source,
                                 labelled_field, parse_dmy, payment_status, prorate,
                                 repair_due_date, safe_int, swap_day_month, title_code, written_dpd)


def one(spark, expr, value, ddl="t string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("Titulo: B\nNN: A", "A"),
    ("NN: A1\r\nCompetencia: 01.01.2026", "A1"),
    ("NN: ", ""),
    ("Obs: nothing here", None),
    (None, None),
    ("xx nn:  c-9 \nTitulo: Z", "c-9"),
    ("Titulo:  Fatura Única ", "Fatura Única"),
    ("NN:\tX ", "\tX"),
])
def test_title_code(spark, text, expected):
    assert one(spark, title_code(F.col("t")), text) == expected


@pytest.mark.parametrize("text,expected", [
    ("DPD: -15 dias", -15), ("dpd:  42", 42), ("DPD: 1-2", None), ("DPD: x", None),
    ("NN:12345", None), ("DPD: 99999999999", None), ("DPD:\n7", None), (None, None),
    ("DPD:" + " " * 19 + "5", 5), ("DPD:" + " " * 20 + "5", None), ("DPD: -0 dias", 0),
])
def test_written_dpd(spark, text, expected):
    assert one(spark, written_dpd(F.col("t")), text) == expected


@pytest.mark.parametrize("text,expected", [
    (" 12 ", 12), ("12.5", None), ("99999999999", None), ("", None), ("n/a", None),
    ("12 dias", None), (None, None), ("-3", -3), ("+4", 4), ("\t5", None),
])
def test_safe_int(spark, text, expected):
    assert one(spark, safe_int(F.col("t")), text) == expected


def test_labelled_field(spark):
    text = "Competencia:  08.04.2026 \r\nVencimento:\nDPD: 1"
    assert one(spark, labelled_field(F.col("t"), "Competencia:"), text) == "08.04.2026"
    assert one(spark, labelled_field(F.col("t"), "Vencimento:"), text) is None
    assert one(spark, labelled_field(F.col("t"), "Missing:"), text) is None
    long = "Vencimento: " + "x" * 60
    assert one(spark, labelled_field(F.col("t"), "Vencimento:"), long) == "x" * 49


@pytest.mark.parametrize("text,expected", [
    ("4.8.2026", dt.date(2026, 8, 4)), ("31.02.2026", None), ("04.08.26", None), ("", None),
    ("04/08/2026", None), ("29.02.2024", dt.date(2024, 2, 29)), (None, None),
])
def test_parse_dmy(spark, text, expected):
    assert one(spark, parse_dmy(F.col("t")), text) == expected


def test_swap_day_month(spark):
    assert one(spark, swap_day_month(F.col("t")), "04.08.2026") == "08.04.2026"
    assert one(spark, swap_day_month(F.col("t")), None) is None


@pytest.mark.parametrize("due,competence,expected,source", [
    ("04.08.2026", "08.04.2026", dt.date(2026, 4, 8), "swapped"),
    ("10.04.2026", "01.03.2026", dt.date(2026, 10, 4), "swapped"),
    ("15.04.2026", "01.03.2026", dt.date(2026, 1, 3), "fallback"),
    (None, "04.08.2026", dt.date(2026, 4, 8), "fallback"),
    (None, "25.03.2026", None, "none"),
    ("10.04.2026", None, dt.date(2026, 4, 10), "as_written"),
    ("10.04.2026", "01.04.2026", dt.date(2026, 4, 10), "as_written"),
])
def test_repair_due_date(spark, due, competence, expected, source):
    df = spark.createDataFrame([(due, competence)], "v string, c string")
    row = df.select(repair_due_date("v", "c").alias("d"), due_date_source("v", "c").alias("s")).first()
    assert (row["d"], row["s"]) == (expected, source)


@pytest.mark.parametrize("tax_id,expected", [
    ("000.000.000-00", "CPF"), ("00.000.000/0001-00", "CNPJ"), (None, "CPF"), ("", "CPF"),
    ("12 345 678 0001 99", "CNPJ"), ("123", "CPF"),
])
def test_document_type(spark, tax_id, expected):
    assert one(spark, document_type(F.col("t")), tax_id) == expected


@pytest.mark.parametrize("actual,original,expected", [
    ("0", "0", "PAGO TOTAL"), ("-5", "10", "PAGO PARCIAL"), ("12", "10", "EM ABERTO"),
    (None, "10", "EM ABERTO"), ("3", None, "EM ABERTO"),
])
def test_payment_status(spark, actual, original, expected):
    df = spark.createDataFrame([(actual, original)], "a string, o string") \
        .select(F.col("a").cast("decimal(18,2)").alias("a"), F.col("o").cast("decimal(18,2)").alias("o"))
    assert df.select(payment_status("a", "o")).first()[0] == expected


@pytest.mark.parametrize("age,expected", [
    (0, ""), (1, "A - 1 A 30 | 6%"), (30, "A - 1 A 30 | 6%"), (31, "B - 31 A 60 | 11%"),
    (1801, "O - 1801 A 99999 | 40%"), (100000, ""), (None, ""), (-4, ""),
])
def test_ageing_band(spark, age, expected):
    assert one(spark, ageing_band(F.col("t")), age, "t int") == expected


@pytest.mark.parametrize("amount,part,total,expected", [
    ("1000000", "1", "3", "333333.33"), ("100", "1", "20000.01", "0.00"), ("-0.03", "1", "6", "-0.01"),
    ("100", "100", "300", "33.33"), ("200", "200", "300", "133.33"), ("0.01", "1", "2", "0.01"),
    ("-0.01", "1", "2", "-0.01"), ("100", "1", "0", None), (None, "1", "2", None),
    ("99999999999999.99", "99999999999999.99", "99999999999999.99", "99999999999999.99"),
])
def test_prorate(spark, amount, part, total, expected):
    df = spark.createDataFrame([(amount, part, total)], "a string, p string, t string").select(
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("a", "p", "t")])
    got = df.select(prorate("a", "p", "t")).first()[0]
    assert got == (None if expected is None else Decimal(expected))


def test_prorate_matches_fractions(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st

    cents = st.integers(min_value=-10**9, max_value=10**9)

    def exact(a, p, t):
        value = Fraction(a * p, t)
        sign = -1 if value < 0 else 1
        whole = abs(value)
        rounded = int(whole) + (1 if whole - int(whole) >= Fraction(1, 2) else 0)
        return Decimal(sign * rounded) / 100

    cases = []

    @settings(max_examples=40, deadline=None)
    @given(cents, st.integers(min_value=1, max_value=10**9), st.data())
    def collect(a, t, data):
        # An invoice's paid amount is part of its day's total.
        cases.append((a, data.draw(st.integers(min_value=0, max_value=t)), t))

    collect()
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(p) / 100, Decimal(t) / 100) for a, p, t in cases],
                               "a decimal(18,2), p decimal(18,2), t decimal(18,2)")
    got = [r[0] for r in df.select(prorate("a", "p", "t")).collect()]
    assert got == [exact(a, p, t) for a, p, t in cases]


def test_commission_rounds_half_away(spark):
    df = spark.createDataFrame([(Decimal("33.33"), Decimal("0.0600")), (Decimal("-0.25"), Decimal("0.1000"))],
                               "p decimal(18,2), r decimal(9,4)")
    assert [r[0] for r in df.select(commission("p", "r")).collect()] == [Decimal("2.00"), Decimal("-0.03")]
