"""Checks and audits on small rows built here, odd rows included.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from arrearage.config import RunConfig
from arrearage.plans import audits
from arrearage.schemas import SOURCES
from arrearage.sources.tables import Sources

D = dt.date


def sources(spark, **rows) -> Sources:
    return Sources(**{name: spark.createDataFrame(data, SOURCES[name]) for name, data in rows.items()})


def test_band_conflicts_pairs(spark):
    r = Decimal
    y0, y1 = D(2026, 1, 1), D(2026, 12, 31)
    bands = [
        (1, 1, 30, r("0.0600"), y0, y1), (1, 31, 60, r("0.1100"), y0, y1),    # touching, no overlap
        (1, 30, 45, r("0.0700"), y0, y1),                                      # overlaps both
        (2, 5, 9, r("0.0100"), y0, y1), (2, 5, 9, r("0.0100"), y0, y1), (2, 5, 9, r("0.0100"), y0, y1),
        (3, 1, 99999, r("0.4000"), y0, None),                                  # open end: not valid
        (3, 1, 10, r("0.1000"), D(2025, 1, 1), D(2025, 12, 31)),               # expired
        (4, 50, 40, r("0.2000"), y0, y1), (4, 1, 100, r("0.3000"), y0, y1),    # empty range pairs with none
        (5, 1, 1, r("0.0100"), y0, y1), (5, 1, 99999, r("0.0200"), y0, y1),    # one shared day
    ]
    src = sources(spark, rate_bands=bands)
    got = sorted(tuple(x) for x in audits.rate_band_conflicts(src, RunConfig(None, D(2026, 4, 30))).collect())
    assert got == [
        (1, 1, 30, r("0.0600"), 30, 45, r("0.0700")),
        (1, 30, 45, r("0.0700"), 31, 60, r("0.1100")),
        (2, 5, 9, r("0.0100"), 5, 9, r("0.0100")),
        (2, 5, 9, r("0.0100"), 5, 9, r("0.0100")),
        (2, 5, 9, r("0.0100"), 5, 9, r("0.0100")),
        (5, 1, 1, r("0.0100"), 1, 99999, r("0.0200")),
    ]


def test_quarantine_reasons(spark):
    ts = dt.datetime(2026, 4, 1, 8, 0)
    m = Decimal
    invoices = [
        (1, 10, "1", ts, m("5.00"), m("0.00"), "NN: A"),      # accepted
        (2, 99, "2", ts, m("5.00"), None, " \t\r\n"),        # unknown case, no capital, blank text
        (3, 10, "3", ts, m("5.00"), m("1.00"), "x"),          # three identical rows
        (3, 10, "3", ts, m("5.00"), m("1.00"), "x"),
        (3, 10, "3", ts, m("5.00"), m("1.00"), "x"),
        (4, 10, None, None, None, m("1.00"), None),           # no capital, no text
    ]
    cases = [(10, 516, "r", None, None, None)]
    src = sources(spark, invoices=invoices, cases=cases)
    got = sorted((x.invoice_id, x.reasons) for x in audits.invoice_quarantine(src).collect())
    assert got == [(2, "unknown_case,no_capital,no_description"), (3, "repeated_row"), (3, "repeated_row"),
                   (4, "no_capital,no_description")]
    assert audits.classify_invoices(src).count() == len(invoices)


def test_repeated_payment_ids(spark):
    m = Decimal
    row = (1, 7, D(2026, 4, 2), m("10.00"), D(2026, 4, 2), "10:00:00", None, None)
    other = (1, 8, D(2026, 4, 2), m("10.00"), D(2026, 4, 2), "10:00:00", "f", "u")
    changed = (1, 8, D(2026, 4, 2), m("11.00"), D(2026, 4, 2), "10:00:00", "f", "u")
    src = sources(spark, payments=[row, row, other, changed, (2, 9, None, None, None, None, None, None)])
    got = sorted(tuple(x) for x in audits.repeated_payment_ids(src).collect())
    assert got == [(7, 2, True), (8, 2, False)]


def test_broken_links(spark):
    cases = [(1, 516, "r", None, None, None), (2, 516, "r", None, None, 20), (3, 516, "r", None, None, 30),
             (4, 516, "r", None, None, 40), (5, 517, "r", None, None, None)]
    src = sources(spark, cases=cases, debtors=[(30, 300), (40, 400)], persons=[(400, "123")])
    got = sorted(tuple(x) for x in audits.broken_debtor_links(src, RunConfig(516)).collect())
    assert got == [(1, None, "no debtor id"), (2, 20, "debtor missing"), (3, 30, "person missing")]
