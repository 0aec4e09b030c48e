"""A small month worked by hand: parsing, repair, dedup, matching, proration, commission.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from arrearage.config import AGEING_BANDS, RunConfig
from arrearage.plans import stages
from arrearage.schemas import SOURCES, output
from arrearage.sources.tables import Sources

D = dt.date
AS_OF = D(2026, 4, 30)


def _desc(code_line, competence, due, dpd):
    return f"{code_line}\nCompetencia: {competence}\nVencimento: {due}\nDPD: {dpd}"


def example_sources(spark) -> Sources:
    def ts(d):
        return dt.datetime(d.year, d.month, d.day, 10, 0)

    invoices = [
        (11, 1, "001", ts(D(2026, 4, 20)), "100", "0", _desc("NN: A1", "08.04.2026", "04.08.2026", 22)),
        (12, 1, "002", ts(D(2026, 4, 20)), "400", "200", _desc("NN: A2", "10.02.2026", "10.02.2026", 79)),
        (13, 1, "003", ts(D(2026, 4, 20)), "100", "0", _desc("NN: A1", "03.05.2026", "03.05.2026", -3)),
        (21, 2, "001", ts(D(2026, 3, 15)), "250", "0", _desc("Titulo: B1", "01.03.2026", "15.04.2026", 15)),
        (22, 2, "002", ts(D(2026, 4, 10)), "90", "90", _desc("Titulo: B2", "10.02.2026", "10.02.2026", 79)),
        (31, 3, "001", ts(D(2026, 4, 5)), "80", "0", None),
        (32, 3, "002", ts(D(2026, 4, 6)), "60", "30", _desc("NN: C2", "05.03.2026", "05.03.2026", 56)),
        (41, 4, "001", ts(D(2026, 4, 6)), "70", "0", _desc("NN: D1", "05.03.2026", "05.03.2026", 56)),
    ]
    inv = spark.createDataFrame(
        [(i, c, n, u, Decimal(o), Decimal(a), d) for i, c, n, u, o, a, d in invoices],
        "invoice_id bigint, case_id bigint, invoice_number string, update_date timestamp_ntz, "
        "original_capital decimal(18,2), actual_capital decimal(18,2), description string")
    cases = spark.createDataFrame([(1, 516, "r1", "c1", 1, None), (2, 516, "r2", "c2", 1, None),
                                   (3, 516, "r3", "c3", 1, None), (4, 517, "r4", "c4", 1, None)],
                                  SOURCES["cases"])
    attrs = spark.createDataFrame([(3, 560, "45")], SOURCES["case_attributes"])
    pay = [(101, 1, D(2026, 4, 18), "100"), (102, 1, D(2026, 4, 19), "200"), (103, 1, D(2026, 4, 25), "50"),
           (201, 2, D(2026, 4, 2), "250"), (202, 2, D(2026, 3, 31), "10"), (301, 3, D(2026, 4, 5), "80"),
           (401, 4, D(2026, 4, 6), "70")]
    payments = spark.createDataFrame([(c, p, d, Decimal(a), d, "10:00:00", "f.txt", "u") for p, c, d, a in pay],
                                     SOURCES["payments"])
    bands = spark.createDataFrame([(516, lo, hi, Decimal(pct) / 100, D(2026, 1, 1), D(2026, 12, 31))
                                   for _, lo, hi, pct in AGEING_BANDS], SOURCES["rate_bands"])
    def empty(name):
        return spark.createDataFrame([], SOURCES[name])

    return Sources(cases=cases, invoices=inv, case_attributes=attrs, debtors=empty("debtors"),
                   persons=empty("persons"), payments=payments, promises=empty("promises"), rate_bands=bands)


@pytest.fixture(scope="module")
def fact(spark):
    src = example_sources(spark)
    return output(stages.commission_rows(src, RunConfig(516, AS_OF)), "commission_fact").cache()


def test_fact_rows(fact):
    got = sorted((r.invoice_id, r.status_pagamento, r.data_vencimento, r.dpd_final, r.fase[:1] if r.fase else "",
                  r.payment_id, r.payed_capital_proporcional, r.commission_rate, r.valor_comissao)
                 for r in fact.collect())
    m = Decimal
    assert got == [
        (11, "PAGO TOTAL", D(2026, 4, 8), 22, "A", 101, m("33.33"), m("0.0600"), m("2.00")),
        (12, "PAGO PARCIAL", D(2026, 2, 10), 79, "C", 102, m("133.33"), m("0.1300"), m("17.33")),
        (21, "PAGO TOTAL", D(2026, 1, 3), 117, "D", 201, m("250.00"), m("0.1500"), m("37.50")),
        (31, "PAGO TOTAL", None, 45, "", 301, m("80.00"), m("0.1100"), m("8.80")),
        (32, "PAGO PARCIAL", D(2026, 3, 5), 56, "B", None, None, m("0.1100"), None),
    ]


def test_fact_stamps_load_date(fact):
    assert {r.data_carga for r in fact.collect()} == {AS_OF}
