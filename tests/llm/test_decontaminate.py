"""Leaks planted in made-up documents are found, in whatever order; clean ones are not."""

from __future__ import annotations

import random

import numpy as np

from arrearage.llm import decontaminate
from arrearage.llm.decontaminate import find_leaks, tiles, without_leaks
from tests.llm.conftest import prose


def distinct_words(start, count):
    return " ".join(f"term{i}" for i in range(start, start + count))


def test_planted_passages(spark, rng, monkeypatch):
    items = [(i, distinct_words(100 * i, 40)) for i in range(8)] + [(8, "too short an item"), (9, None), (10, "")]
    texts = {i: prose(rng, 300) for i in range(20)}
    words = items[1][1].split()
    texts[1] += " " + items[0][1].upper().replace(" ", ", ") + "! " + prose(rng, 50)
    texts[2] += " " + " ".join(words[20:]) + " and then " + " ".join(words[:20])
    texts[3] += " " + " ".join(items[2][1].split()[:12])
    texts[4] = "too short an item " + " ".join(w for i in range(0, 40, 4) for w in [*words[i : i + 4], "x"])
    df = spark.createDataFrame([*texts.items(), (30, None), (31, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (decontaminate.BLOCK_CHARACTERS, 500):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", size)
        found = {(r.doc_id, r.item_id): r for r in find_leaks(df, benchmark).collect()}
        assert set(found) == {(1, 0), (2, 1)}
        assert found[1, 0].coverage == 1 and [t.words for t in found[2, 1].tiles] == [20, 20]
        assert {r.doc_id for r in without_leaks(df, benchmark).collect()} == {*range(20), 30, 31} - {1, 2}


def test_tiles_are_the_longest_first_and_never_overlap():
    rng = random.Random(5)
    for _ in range(200):
        item = np.array([rng.randrange(4) for _ in range(rng.randrange(0, 25))], dtype=np.uint64)
        document = np.array([rng.randrange(4) for _ in range(rng.randrange(0, 60))], dtype=np.uint64)
        used_item, used_document, expected = set(), set(), []
        while True:  # brute force: the longest free common run, again and again
            best = 0
            for i in range(len(item)):
                for j in range(len(document)):
                    n = 0
                    while (i + n < len(item) and j + n < len(document) and item[i + n] == document[j + n]
                           and i + n not in used_item and j + n not in used_document):
                        n += 1
                    if n > best:
                        best, at = n, (i, j)
            if best < 3:
                break
            expected.append(best)
            used_item |= set(range(at[0], at[0] + best))
            used_document |= set(range(at[1], at[1] + best))
        found = tiles(item, document, 3)
        assert all((item[i : i + n] == document[j : j + n]).all() for i, j, n in found)
        for side in (0, 1):
            places = [p for tile in found for p in range(tile[side], tile[side] + tile[2])]
            assert len(places) == len(set(places))
        assert [n for *_, n in found] == sorted((n for *_, n in found), reverse=True)
        assert [n for *_, n in found][:1] == expected[:1]


def test_odd_rows(spark, odd_documents):
    benchmark = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(500, 520))), (None, None)], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(odd_documents, benchmark).collect()) == [5, 6]
    assert without_leaks(odd_documents, benchmark).count() == odd_documents.count() - 2
    assert without_leaks(odd_documents, benchmark).columns == odd_documents.columns
    assert find_leaks(odd_documents.limit(0), benchmark).count() == 0
    assert find_leaks(odd_documents, benchmark.limit(0)).count() == 0
