"""Top-k search against scoring every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrearage.llm import search


def expected(rows, k):
    clean = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, query in dict((i, v) for i, v in clean if i % 10 == 0).items():
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in clean if i != q and len(v) == len(query))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [search.QUERY_BLOCK, 7])
def test_matches_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 8)) * rng.lognormal(size=(900, 1))
    vectors[300:400] = vectors[5]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 8), (1030, [math.inf] * 8), (None, [1.0] * 8),
             (1040, [0.0] * 8), (1050, []), (1060, [1.0, 2.0]), (1061, [2.0, 1.0]), (1062, [2.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = search.top_matches(df, F.col("vec_id") % 10 == 0, k=5).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5)
    assert search.top_matches(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_stops_before_the_end_of_the_lists():
    vectors = np.zeros((20_000, 4), dtype=np.int64)
    vectors[:, 0] = np.arange(20_000)
    lists = search.SortedLists(np.arange(20_000), vectors)
    lists.vectors = vectors.copy()
    lists.vectors[: 10_000] = 10**9  # would win if the search looked at them
    assert lists.best(np.array([1, 0, 0, 0]), -1, 3)[0].tolist() == [19_999, 19_998, 19_997]
