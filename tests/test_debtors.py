"""Debtors of cases, and what the commission fact takes from them, worked out in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from arrearage.plans import queries as q
from arrearage.plans.reference_sql import COMMISSION_ROWS_SQL, DEBTOR_COLUMNS
from tests.conftest import data_dir
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def debtors(spark, folder):
    """``{case_id: (case_statute_id, persons_born_number, documento_tipo)}`` of the client's unbroken chains."""
    def table(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()

    number = {r.persons_id: r.persons_born_number for r in table("persons")}
    person = {r.debtor_id: r.persons_id for r in table("debtors")}
    out = {}
    for case in table("cases"):
        if case.client_id == 516 and person.get(case.debtor_id) in number:
            tax_id = number[person[case.debtor_id]]
            digits = [c for c in tax_id or "" if c not in ".-/ "]
            out[case.case_id] = (case.case_statute_id, tax_id, "CNPJ" if len(digits) > 11 else "CPF")
    return out


def test_case_debtors(spark, folder, debtors):
    got = q.case_debtors(spark, folder).collect()
    assert len(got) == len(debtors) and {r.case_id: tuple(r[1:]) for r in got} == debtors


def test_commission_fact_and_its_splits(spark, folder, debtors):
    fact = q.commission_fact(spark, folder)
    assert_same(fact.drop(*DEBTOR_COLUMNS), folder, COMMISSION_ROWS_SQL)
    splits = {0: q.commission_by_statute, 2: q.commission_by_document_type}
    expected = {place: defaultdict(lambda: [0, Decimal("0.00")]) for place in splits}
    for r in fact.collect():
        own = debtors.get(r.case_id, (None,) * 3)
        assert tuple(r[c] for c in DEBTOR_COLUMNS) == own
        for place, sums in expected.items():
            sums[own[place]][0] += 1
            sums[own[place]][1] += r.valor_comissao or 0
    for place, query in splits.items():
        assert {r[0]: [r[1], r[2]] for r in query(spark, folder).collect()} == expected[place]
