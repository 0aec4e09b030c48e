"""Licence notices planted in made-up documents."""

from __future__ import annotations

import pytest

from arrearage.llm import licenses
from arrearage.llm.licenses import HELD_OUT_NOTICES, NOTICES, UNKNOWN, find_notices, train
from tests.llm.conftest import prose


@pytest.fixture()
def documents(spark, rng):
    rows = []
    for i in range(420):
        lines = [prose(rng, rng.randrange(3, 25)) for _ in range(5)]
        if i % 10 == 0:
            notices = [n for family in NOTICES.values() for n in family]
            lines.insert(2, notices[i // 10 % len(notices)])
        rows.append((i, "\n".join(lines)))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_notices_are_found_with_their_family(spark, documents, odd_documents):
    family = {notice: name for name, notices in NOTICES.items() for notice in notices}
    model = train(documents)
    found = find_notices(documents, model).collect()
    assert {(r.doc_id, r.paragraph_no) for r in found} == {(i, 2) for i in range(0, 420, 10)}
    assert all(r.family == family[r.paragraph] and r.similarity == 1 for r in found)
    others = [*HELD_OUT_NOTICES, "Licensed under the Open Government Licence v3.0.", "Released under the Sleepycat License."]
    whole = [
        ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                 "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("AGPL", "Licensed under the GNU Affero General Public License v3."), ("GPL", "Licensed under the GNU General Public License, version 2."),
        ("CC BY-NC-SA", "Text is available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License."),
        ("ISC", "Licensed under the ISC License."), ("EPL", "Licensed under the Eclipse Public License 1.0.")]
    rows = [*((UNKNOWN, x) for x in others), *whole]
    named = find_notices(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.family for r in named} == {i: name for i, (name, _) in enumerate(rows)}
    assert find_notices(odd_documents, model).count() == 0
    assert find_notices(odd_documents.limit(0), model).count() == 0
    assert find_notices(documents.limit(0)).count() == 0


def test_notices_need_no_word_for_permission(spark, documents):
    """Short forms and the later lines of a wrapped notice are notices, too."""
    lines = [("CC BY-SA", "Creative Commons Attribution-ShareAlike 4.0 International"), ("CC BY-SA", "CC BY-SA 4.0"),
             ("MIT", "of this software and associated documentation files (the \"Software\"), to deal")]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(lines)], "doc_id long, text string")
    found = find_notices(rows, train(documents)).collect()
    assert {r.doc_id: r.family for r in found} == {i: family for i, (family, _) in enumerate(lines)}


def test_only_likely_notices_are_compared_with_the_known_ones(spark, rng, documents, monkeypatch):
    """Comparing is slow, and common words of a notice, such as "for", are in most paragraphs."""
    compared = []

    def stored(df, purpose, store=licenses.stored):
        compared.append(store(df, purpose))
        return compared[-1]

    monkeypatch.setattr(licenses, "stored", stored)
    lines = [*(f"{prose(rng, 20)} for all {prose(rng, 5)}" for _ in range(40)), "Licensed under CC BY 4.0."]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "doc_id long, text string")
    assert [(r.doc_id, r.family) for r in find_notices(rows, train(documents)).collect()] == [(40, "CC BY")]
    assert [x.count() for x in compared] == [1]
