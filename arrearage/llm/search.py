"""Exact top-k search by inner product, with Fagin's threshold algorithm.

Every task holds one block of the vectors, with a list per dimension sorted by that
component.  For a query it goes down all lists together, from the end that the query's
sign favours, and scores each vector at first sight.  No vector further down can score
more than the components now reached would give together, so the search stops once the
k-th score found exceeds that bound.  The blocks' best are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096


class SortedLists:
    """A block of integer vectors of one length, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best for a query, its own id left out."""
        count = len(self.ids)
        used = np.flatnonzero(query)
        seen = np.zeros(count, dtype=bool)
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, max(64, 4 * k)
        while depth < count:
            end = min(depth + step, count)
            rows = np.where(query[used] > 0, count - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
            new = np.unique(self.order[rows, used]) if len(used) else np.arange(count)
            new = new[~seen[new]]
            seen[new] = True
            new = new[self.ids[new] != own]
            places, scores = np.concatenate([places, new]), np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((self.ids[places], -scores))[:k]
            places, scores = places[top], scores[top]
            bound = int((self.values[rows[-1], used] * query[used]).sum()) if len(used) else 0
            if not len(used) or seen.all() or (len(scores) == k and scores[-1] > bound):
                break
            depth, step = end, 2 * step
        return self.ids[places], scores


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best among all other rows.

    Components become integers, ``floor(scale * x)``, so scores are exact; equal scores go
    to the smaller id.  Null vectors and ids, and vectors with null or non-finite
    components take no part; vectors of different lengths never match.  A repeated row is
    a candidate for each time it appears, but not for a query with its id.

    Queries go out in blocks of ``QUERY_BLOCK``, so only a bounded number is broadcast.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    clean = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).where(usable)
    clean = clean.select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("asks"))
    queries = clean.where("asks").select("vec_id", "vector").distinct()
    count = queries.count()
    schema = "query_id long, vec_id long, score long"
    found = vectors.sparkSession.createDataFrame([], schema)
    blocks = max(1, -(-count // QUERY_BLOCK))
    for block in range(blocks if count else 0):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        pairs = [(i, np.array(vector, dtype=np.int64)) for i, vector in zip(part["vec_id"], part["vector"], strict=True)]
        shared = vectors.sparkSession.sparkContext.broadcast(pairs)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch["vector"].value_lengths().to_numpy()
                ids = batch["vec_id"].to_numpy()
                flat, ends = batch["vector"].flatten().to_numpy(), np.cumsum(lengths)
                for length in np.unique(lengths).tolist():
                    mine = np.flatnonzero(lengths == length)
                    places = (ends[mine] - length)[:, None] + np.arange(length)
                    lists = SortedLists(ids[mine], flat[places])
                    for query_id, query in shared.value:
                        if len(query) == length:
                            best, scores = lists.best(query, query_id, k)
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(best), query_id)), pa.array(best), pa.array(scores)],
                                ["query_id", "vec_id", "score"])

        found = found.union(clean.select("vec_id", "vector").mapInArrow(run, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
