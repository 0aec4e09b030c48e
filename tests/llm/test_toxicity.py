"""Held-out accuracy of the toxicity model on made-up labelled documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrearage.llm.toxicity import score_toxicity, train, without_toxic
from tests.llm.conftest import prose

INSULTS = ["blockhead", "nitwit", "dunderhead"]  # made up for the test


@pytest.fixture()
def labelled(spark, rng):
    rows = []
    for i in range(1200):
        sentences = [prose(rng, 8).replace(".", "") + "." for _ in range(rng.randrange(1, 12))]
        if toxic := int(i % 6 == 0):
            sentences[rng.randrange(len(sentences))] = f"You {rng.choice(INSULTS)} of a {rng.choice(INSULTS)}er."
        rows.append((i, " ".join(sentences), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_documents_and_their_sentences(labelled):
    documents, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")
    model = train(documents, labels, usable=F.col("labelled") < 900)
    rows = score_toxicity(documents.where("doc_id >= 900"), model).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)
    for r in rows:
        assert all(any(word in s.text for word in INSULTS) for s in r.sentences)
    assert 700 <= without_toxic(documents.where("doc_id < 900"), model).count() <= 765


def test_odd_rows(spark, labelled, odd_documents):
    model = train(labelled, labelled)
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score < 0.5 for r in rows)
    assert without_toxic(odd_documents, model).collect() == odd_documents.collect()
    assert score_toxicity(odd_documents.limit(0), model).count() == 0
    for labels in (labelled.limit(0), labelled.where("toxic = 0"), labelled.withColumn("toxic", F.lit(None).cast("int"))):
        assert without_toxic(odd_documents, train(odd_documents, labels)).count() == odd_documents.count()
