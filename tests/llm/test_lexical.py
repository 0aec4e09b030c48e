"""Ranked term search against scoring every document."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from arrearage.llm import lexical
from arrearage.llm.lexical import Collection, Searcher, search_terms, terms_of
from tests.llm.conftest import WORDS


def words_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in found]


def best_by_brute_force(documents, queries, k):
    """``(item_id, rank, doc_id, score)`` by the formula, for every pair."""
    texts = [(i, words_of(t)) for i, t in documents if i is not None]
    count, total = sum(1 for _, w in texts if w), sum(len(w) for _, w in texts)
    out = []
    for item_id, text in {(i, t) for i, t in queries}:
        scores = []
        for doc_id, words in texts:
            score = 0
            for term in words_of(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in w for _, w in texts) + 1)))
                if tf := words.count(term):
                    score += weight * (10**9 * tf // (1000 * tf + 8 * (25 + 75 * len(words) * count // total)))
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(out, key=str)


def test_terms():
    text = "It's É-cole x_y2 \U0001f600ÀB\x7f\x00z １"
    assert [t.decode() for t in terms_of(text.encode())] == words_of(text) == ["it", "s", "É", "cole", "x", "y2", "\U0001f600Àb", "z", "１"]


@pytest.mark.parametrize("block", [4, 1024])
def test_best_documents_equal_brute_force(spark, rng, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical, "QUERY_BLOCK", 5)
    words = [*WORDS, *(f"rare{i}" for i in range(60)), "É", "ZONE"]
    texts = [" ".join(rng.choice(words[:rng.randrange(3, len(words))]) for _ in range(rng.choice([1, 5, 30, 400]))) for _ in range(120)]
    documents = [*enumerate([*texts, *texts[:9], None, "", " ., "]), (7, texts[3]), (None, texts[0])]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)]
    queries += [queries[0], (0, "other words of the river"), (90, None), (91, ""), (None, "stone zone"), (92, "unheardof")]
    found = search_terms(spark.createDataFrame(documents, "doc_id long, text string"),
                         spark.createDataFrame(queries, "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect()), key=str) == best_by_brute_force(documents, queries, 4)


def test_bounds_are_never_too_low(rng):
    collection = Collection(500, 20_000, {w.encode(): rng.randrange(400) for w in WORDS})
    documents = []
    for i in range(200):
        counts = lexical.Counter(rng.choices([w.encode() for w in WORDS], k=rng.randrange(1, 90)))
        documents.append(lexical.Document(i, collection.length_part(counts.total()), counts))
    query = Searcher([lexical.Counter(w.encode() for w in WORDS)], collection, 3).queries[0]
    block = lexical.SignatureBlock(documents)
    bounds = query.weights @ block.additions(np.array([hash(t) for t in query.terms]))
    exact = np.array([query.score(d) for d in documents])
    assert (bounds >= exact).all() and bounds.sum() < 1.3 * exact.sum()


def test_odd_rows(spark, odd_documents):
    queries = spark.createDataFrame([(1, "same TEXT", 5)], "item_id int, text string, rank int")
    found = search_terms(odd_documents, queries)
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 5), (2, 1), (3, 1)]
    assert search_terms(odd_documents.limit(0), queries).count() == search_terms(odd_documents, queries.limit(0)).count() == 0
