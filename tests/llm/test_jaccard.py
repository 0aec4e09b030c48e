"""Similarity join against comparing every pair of sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from arrearage.llm import jaccard
from arrearage.llm.components import components
from arrearage.llm.count_tree import linked_pairs
from tests.llm.conftest import prose


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def expected_groups(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in set(group)}
    return sorted((str(rows[i][0]), len(sets[i]), str(least[group[i]])) for i in range(len(rows)))


def found_groups(df, size, percent):
    result = jaccard.similar_documents(df, size, percent).collect()
    assert len({r.row for r in result}) == len(result)
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in result)


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("part", [jaccard.PART_SHINGLES, 3_000])
def test_matches_all_pairs(spark, rng, monkeypatch, size, percent, part):
    monkeypatch.setattr(jaccard, "PART_SHINGLES", part)  # small parts cut large groups
    texts = [prose(rng, rng.choice([1, 2, 3, 9, 12, 60, 300])) for _ in range(60)]
    texts += [edited(rng, texts[rng.randrange(60)], rng.choice([0, 1, 2, 4, 8])) for _ in range(120)]
    hot = prose(rng, 200)
    texts += [edited(rng, hot, rng.choice([1, 2, 3])) for _ in range(60)] + [hot] * 40
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found_groups(df.sort("doc_id"), size, percent) == expected_groups(rows, size, percent)


def test_rows_keep_their_numbers_when_scans_are_split_anew(spark, rng, scratch, resplit):
    texts = [prose(rng, 60) for _ in range(120)]
    rows = list(enumerate(texts + [edited(rng, t, 1) for t in texts]))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{scratch}/documents")
    assert found_groups(spark.read.parquet(f"{scratch}/documents"), 3, 90) == expected_groups(rows, 3, 90)


def test_pairs_at_the_threshold_are_linked(spark):
    rows = []
    for number in (22232, 29340):  # pairs whose minimum hashes have no key in common
        words = [f"w{number}x{i}" for i in range(102)]
        rows += [(number, " ".join(words)), (number + 1, " ".join(words[:92]))]
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90) == expected_groups(rows, 3, 90)


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(5)
    for size in (10, 11, 19, 20, 30, 101, 999) * 60:
        union = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        missing = np.zeros(size, dtype=int)
        missing[rng.choice(size, size // 10, replace=False)] = rng.integers(1, 3, size // 10)
        one, other = (jaccard._part_keys(union[missing != side], 90) for side in (1, 2))
        assert len(np.intersect1d(one, other))


def test_odd_rows(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found_groups(odd_documents, 5, 80) == expected_groups(rows, 5, 80)
    assert found_groups(odd_documents.limit(0), 5, 80) == []


def test_tree_finds_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in rng.integers(1, 400, 40)]
    sets = base + [np.unique(np.concatenate([s[: int(len(s) * rng.uniform(0.85, 1))], rng.integers(0, 2**63, 4, dtype=np.uint64)]))
                   for s in base for _ in range(4)]

    def parts(pairs):
        root = list(range(len(sets)))
        for a, b in pairs:
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
        return {frozenset(i for i in range(len(sets)) if root[i] == r) for r in set(root)}

    every = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j]))
             >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert parts(linked_pairs(sets, 80)) == parts(every)


def test_components_of_a_path_a_star_and_a_circle(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(300, 301), (301, 302), (302, 300)]
    links = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in links] * 2 + [(7, 7), (None, 3), (4, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: i // 100 * 100 for i in [*range(100, 161), *range(200, 260), 300, 301, 302]}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
