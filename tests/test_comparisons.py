"""Changed cases, similar tax ids and debtor counts against plain Python versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from arrearage.plans import queries as q
from arrearage.plans.comparisons import changed_cases, similar_tax_ids
from tests.conftest import data_dir


def test_changed_cases(spark):
    cases = "case_id long, a int, b int"
    money = "case_id long, amount decimal(18,2)"
    before = {"cases": [(1, 1, 1), (2, None, 5), (3, 1, 1), (4, 1, 1), (5, 1, 1), (7, 2, 2)],
              "money": [(1, Decimal(1)), (1, Decimal(2)), (3, Decimal(1)), (4, None), (6, None), (7, Decimal(3)), (7, Decimal(3))]}
    after = {"cases": [(1, 1, 1), (2, 5, None), (3, 1, 1), (4, 1, 1), (8, 1, 1), (7, 2, 2)],
             "money": [(1, Decimal(2)), (1, Decimal(1)), (3, Decimal(1)), (3, Decimal(1)), (4, None), (9, None), (7, Decimal(1)), (7, Decimal(5))]}
    schemas = {"cases": cases, "money": money}
    loads = [{n: spark.createDataFrame(rows, schemas[n]) for n, rows in load.items()} for load in (before, after)]
    assert {tuple(r) for r in changed_cases(*loads).collect()} == {
        (2, "changed"), (3, "changed"), (5, "removed"), (7, "changed"), (8, "added")}
    assert changed_cases(loads[0], loads[0]).count() == 0


def one_error_apart(a, b):
    """Whether a replaced, missing or swapped character turns one text into the other."""
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_similar_tax_ids(spark):
    """All texts of up to four of three characters, made up to be close."""
    ids = ["".join(str(n // 3**i % 3) for i in range(size)) for size in range(5) for n in range(3**size)]
    persons = [f"{i[:1]}.{i[1:]}- " for i in ids] + ids[5:20] + [None]
    count = Counter(ids + ids[5:20])
    got = [tuple(r) for r in similar_tax_ids(spark.createDataFrame([(p,) for p in persons], "persons_born_number string")).collect()]
    assert sorted(got) == sorted((a, b, count[a], count[b]) for a, b in combinations(sorted(set(ids) - {""}), 2) if one_error_apart(a, b))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_debtor_rollup(spark, name):
    folder = os.path.join(data_dir(), name)

    def table(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()

    numbers = {r.persons_id: "".join(c for c in r.persons_born_number or "" if c not in ".-/ ") for r in table("persons")}
    debtors = {r.debtor_id: numbers.get(r.persons_id) for r in table("debtors")}
    cases = {r.case_id: r for r in table("cases")}
    groups = defaultdict(lambda: [0, Decimal("0.00"), set()])
    for client_id in {r.client_id for r in cases.values()}:
        for r in q.aged_invoices(spark, folder, client_id=client_id).collect():
            case = cases[r.case_id]
            keys = (client_id, case.case_statute_id, r.fase)
            for level in range(4):
                group = groups[(level, *keys[:level], *[None] * (3 - level))]
                group[0] += 1
                group[1] += r.actual_capital_total or 0
                group[2] |= {debtors.get(case.debtor_id)} - {None, ""}
    got = {tuple(r[:4]): tuple(r[4:]) for r in q.debtor_rollup(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, (invoices, capital, people) in groups.items():
        assert got[key][:2] == (invoices, capital)
        assert got[key][2] == len(people) if len(people) < 100 else abs(got[key][2] - len(people)) <= 0.05 * len(people)
