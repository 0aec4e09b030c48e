"""Settlements, promises and adjustments against plain Python versions over whole small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from arrearage.config import DEFAULT_MONTH_ENDS, RunConfig
from arrearage.operators import numbering
from arrearage.plans import queries as q
from arrearage.plans import stages
from arrearage.sources.tables import Sources, read_sources
from tests.conftest import data_dir

CLIENT, AS_OF, CENT = 516, dt.date(2026, 4, 30), Decimal("0.01")


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(params=["small cases", "large cases"])
def either_plan(request, monkeypatch):
    """Both plans: a case in one task, and a case cut into slices."""
    if request.param == "large cases":
        monkeypatch.setattr(numbering, "MAX_GROUP_ROWS", 0)


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def client_cases(spark, folder):
    return {r.case_id for r in table(spark, folder, "cases") if r.client_id == CLIENT}


def payments_once(spark, folder):
    return {r.payment_id: r for r in table(spark, folder, "payments")}.values()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def settle_by_hand(spark, folder):
    """Pay the oldest debt with the oldest money, after reversals took money off the last payments."""
    cases, debts, money = client_cases(spark, folder), defaultdict(dict), defaultdict(list)
    for r in q.deduped_invoices(spark, folder).collect():
        if (r.invoice_original_capital or 0) > 0:
            debts[r.case_id][r.invoice_id] = [r.vencimento_description or dt.date.max, r.invoice_id, r.invoice_original_capital]
    for r in payments_once(spark, folder):
        if r.case_id in cases and r.payment_date and r.payed_capital:
            money[r.case_id].append([r.payment_date, r.payment_id, r.payed_capital])
    out = []
    for case_id, paid in money.items():
        reversed_ = -sum(p[2] for p in paid if p[2] < 0)
        paid = sorted(p for p in paid if p[2] > 0)
        for payment in reversed(paid):
            taken = min(payment[2], reversed_)
            payment[2] -= taken
            reversed_ -= taken
        owed = sorted(debts[case_id].values())
        for day, payment_id, left in paid:
            while left and owed:
                covered = min(left, owed[0][2])
                out.append((case_id, payment_id, day, owed[0][1], covered))
                left -= covered
                owed[0][2] -= covered
                if not owed[0][2]:
                    owed.pop(0)
    return sorted(out, key=str)


def test_settlement(spark, folder, either_plan):
    expected = settle_by_hand(spark, folder)
    assert rows(q.first_in_first_out_settlement(spark, folder)) == expected != []


def rate_sum(bands, age, amount):
    rates = [b.commission_rate for b in bands if age is not None and b.dpd_on_payment_day_from <= age <= b.dpd_on_payment_day_to]
    return sum(((amount * r).quantize(CENT, "ROUND_HALF_UP") for r in rates), Decimal("0.00"))


def test_settled_commission(spark, folder):
    ages = {r.invoice_id: r.dpd_final for r in q.aged_invoices(spark, folder).collect()}
    bands, sums = q.active_rate_bands(spark, folder).collect(), defaultdict(lambda: [Decimal("0.00")] * 3)
    for case_id, _, day, invoice_id, covered in settle_by_hand(spark, folder):
        if (day.year, day.month) == (2026, 4):
            settled, earned, paired = sums[case_id]
            sums[case_id] = [settled + covered, earned + rate_sum(bands, ages[invoice_id], covered), paired]
    for r in q.commission_fact(spark, folder).collect():
        settled, earned, paired = sums[r.case_id]
        sums[r.case_id] = [settled, earned, paired + (r.valor_comissao or 0)]
    assert rows(q.settled_commission(spark, folder)) == sorted(((c, *v, v[1] - v[2]) for c, v in sums.items()), key=str)


def test_recovery_by_due_month(spark, folder):
    billed, came = defaultdict(Decimal), defaultdict(lambda: defaultdict(Decimal))
    due = {r.invoice_id: (r.vencimento_description, r.invoice_original_capital) for r in q.deduped_invoices(spark, folder).collect()}
    for day, amount in due.values():
        if day and (amount or 0) > 0:
            billed[day.replace(day=1)] += amount
    for _, _, paid, invoice_id, covered in settle_by_hand(spark, folder):
        if day := due[invoice_id][0]:
            came[day.replace(day=1)][12 * (paid.year - day.year) + paid.month - day.month] += covered
    expected = []
    for month, total in billed.items():
        so_far = Decimal("0.00")
        for after, amount in sorted(came[month].items()) or [(None, Decimal("0.00"))]:
            so_far += amount
            expected.append((month, after, total, amount, so_far, float(so_far) / float(total)))
    assert rows(q.recovery_by_due_month(spark, folder)) == sorted(expected, key=str)


def test_promise_before_payment(spark, folder, either_plan):
    cases, promises = client_cases(spark, folder), defaultdict(list)
    for r in table(spark, folder, "promises"):
        if r.client_id == CLIENT and r.contact_date:
            promises[r.case_id].append((r.contact_date, r.promise_date or dt.date.min, -1 if r.promise_capital is None else r.promise_capital, r))
    expected = []
    for r in payments_once(spark, folder):
        if r.case_id in cases:
            agreed = [p for p in promises[r.case_id] if r.payment_date and p[0] <= r.payment_date]
            last = max(agreed, key=lambda p: p[:3])[3] if agreed else None
            late = (r.payment_date - last.promise_date).days if last and last.promise_date else None
            expected.append((r.case_id, r.payment_id, r.payment_date, r.payed_capital, *(
                (last.contact_date, last.promise_date, last.promise_capital) if last else (None,) * 3), late))
    assert rows(q.promise_before_payment(spark, folder)) == sorted(expected, key=str)


def promises_by_hand(spark, folder):
    """Each promise with the first payment that answers it, or None."""
    paid = defaultdict(list)
    for r in payments_once(spark, folder):
        if r.payment_date and (r.payed_capital or 0) > 0:
            paid[r.case_id].append((r.payment_date, r.payment_id, r.payed_capital))
    promises = {(r.case_id, r.contact_date, r.promise_date, r.promise_capital) for r in table(spark, folder, "promises")
                if r.client_id == CLIENT and r.contact_date and r.promise_date}
    return {p: min((x for x in paid[p[0]] if p[1] <= x[0] <= p[2]), default=None) for p in promises}


def test_case_histories(spark, folder, either_plan):
    promises, expected = promises_by_hand(spark, folder), []
    for case_id, own in groupby(sorted(promises, key=str), key=lambda p: p[0]):
        own = list(own)
        renewed = [p for p in own if promises[p] is None and p[2] < AS_OF and any(x != p and x[1] > p[2] for x in own)]
        if renewed:
            expected.append((case_id, len(renewed), min(p[2] for p in renewed), max(p[1] for p in own)))
    assert rows(q.case_histories_matching(spark, folder)) == sorted(expected, key=str)


def test_open_promises_per_day(spark, folder):
    days = defaultdict(lambda: [0, Decimal("0.00")])
    for _, first, last, capital in promises_by_hand(spark, folder):
        for n in range((last - first).days + 1):
            day = days[first + dt.timedelta(n)]
            day[0] += 1
            day[1] += capital or 0
    assert rows(q.open_promises_per_day(spark, folder)) == sorted(((d, *v) for d, v in days.items()), key=str)


def test_payment_streaks(spark, folder):
    months = defaultdict(lambda: defaultdict(Decimal))
    for r in payments_once(spark, folder):
        if r.payment_date and (r.payed_capital or 0) > 0:
            months[r.case_id][12 * r.payment_date.year + r.payment_date.month - 1] += r.payed_capital
    expected = []
    for case_id, paid in months.items():
        for first in (m for m in paid if m - 1 not in paid):
            last = next(m for m in range(first, 10**6) if m + 1 not in paid)
            ends = [dt.date(m // 12, m % 12 + 1, 1) for m in (first, last)]
            expected.append((case_id, *ends, last - first + 1, sum(paid[m] for m in range(first, last + 1))))
    assert rows(q.payment_streaks(spark, folder)) == sorted(expected, key=str)


def test_late_payment_adjustments(spark, folder):
    src, expected = read_sources(spark, folder), []
    for as_of in DEFAULT_MONTH_ENDS:
        cfg = RunConfig(CLIENT, as_of)
        on_time = src.payments.where(F.col("payment_insert_date").isNull() | (F.col("payment_insert_date") <= F.lit(as_of)))
        late = defaultdict(int)
        for r in stages.month_payments(src, cfg).collect():
            if r.payment_insert_date and r.payment_insert_date > as_of:
                late[r.case_id] += 1
        sums = []
        for version in (Sources(**{**dict(src.items()), "payments": on_time}), src):
            sums.append(defaultdict(lambda: Decimal("0.00")))
            for r in stages.commission_rows(version, cfg).select("case_id", "valor_comissao").collect():
                sums[-1][r.case_id] += r.valor_comissao or 0
        expected += [(as_of, c, n, sums[0][c], sums[1][c], sums[1][c] - sums[0][c]) for c, n in late.items()]
    assert rows(q.late_payment_adjustments(spark, folder)) == sorted(expected, key=str)


def test_payment_day_commission(spark, folder):
    bands, facts = q.active_rate_bands(spark, folder).collect(), defaultdict(list)
    for r in q.commission_fact(spark, folder).collect():
        if r.payed_capital_proporcional is not None:
            facts[r.invoice_id].append(r)
    expected = []
    for invoice_id, found in facts.items():
        r, run_day = found[0], sum((x.valor_comissao or Decimal("0.00") for x in found), Decimal("0.00"))
        age = (r.payment_date - r.data_vencimento).days if r.data_vencimento else r.dpd_final
        then = rate_sum(bands, age, r.payed_capital_proporcional)
        expected.append((invoice_id, r.payment_id, r.payment_date, r.payed_capital_proporcional, r.dpd_final, age, run_day, then, run_day - then))
    assert rows(q.payment_day_commission(spark, folder)) == sorted(expected, key=str)
