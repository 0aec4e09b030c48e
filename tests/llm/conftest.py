"""Small made-up document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from arrearage.llm import jaccard

WORDS = ("river stone market window garden letter winter doctor paper silver music engine village summer "
         "bridge forest teacher island morning number school kitchen travel orange planet").split()


def prose(rng: random.Random, words: int) -> str:
    """Made-up running text."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", ",", "."]) for _ in range(words))


@pytest.fixture()
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture()
def odd_documents(spark):
    """Nulls, empty and blank texts, repeated rows, repeated ids, a long text, and extra
    columns with names that the operators use themselves."""
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, "same words here", "a"), (1, "same words here", "a"), (2, None, "b"), (3, "", None), (4, " \n\t ", "b"),
            (None, "no id at all", "c"), (5, long_text, "c"), (6, long_text, "c"), (5, "another text", None),
            (7, "héllo Wörld \U0001f600 çava", "d"), (None, None, None)]
    return spark.createDataFrame([(i, t, s, 0, 1, "x", "y") for i, t, s in rows],
                                 "doc_id long, text string, source string, row int, shard int, record string, blob string")


@pytest.fixture()
def resplit(spark, monkeypatch):
    """Every scan after the first stored table is split otherwise than those before it."""
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)

    def stored(df, purpose, store=jaccard.stored):
        out = store(df, purpose)
        spark.conf.set(size, "128m")
        return out

    spark.conf.set(size, "64k")
    monkeypatch.setattr(jaccard, "stored", stored)
    monkeypatch.setattr(corpus_pipeline, "stored", stored)
    yield
    spark.conf.set(size, before)
