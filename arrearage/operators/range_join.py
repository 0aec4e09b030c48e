"""Left range join of a value into closed ``[low, high]`` intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Interval tables up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 10_000

# Values per bucket on the partitioned path.  Narrow, so that values spread over many
# buckets however wide the widest interval is.
BUCKET_WIDTH = 64


def range_join(df: DataFrame, intervals: DataFrame, value: str, low: str, high: str,
               keys: Sequence[str] = (), max_broadcast_rows: int | None = None) -> DataFrame:
    """Attach every interval row with ``low <= df[value] <= high`` (and equal ``keys``).

    A value in no interval keeps its row with nulls; one in several intervals gets one
    row per interval.  The interval table is counted first: up to
    ``max_broadcast_rows`` rows it is broadcast and joined in place; beyond that both
    sides are bucketed on the value and equi-joined on the bucket, so neither side has
    to fit in memory.  ``max_broadcast_rows`` defaults to ``MAX_BROADCAST_ROWS``.
    """
    keys = list(keys)
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    size = intervals.count()
    cond = F.col(value).between(F.col(low), F.col(high))
    if size <= limit:
        on = cond
        right = intervals
        if keys:
            right = intervals.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                                     *[c for c in intervals.columns if c not in keys])
            for k in keys:
                on = on & (F.col(k) == F.col(f"_r_{k}"))
        joined = df.join(F.broadcast(right), on, "left")
        return joined.drop(*[f"_r_{k}" for k in keys])
    return _bucketed(df, intervals, value, low, high, keys)


def _bucketed(df: DataFrame, intervals: DataFrame, value: str, low: str, high: str,
              keys: list[str]) -> DataFrame:
    valid = intervals.where(F.col(low) <= F.col(high))
    right = (valid.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                          *[c for c in intervals.columns if c not in keys],
                          F.explode(F.sequence(F.floor(F.col(low) / BUCKET_WIDTH),
                                               F.floor(F.col(high) / BUCKET_WIDTH))).alias("_bucket")))
    left = df.withColumn("_bucket", F.floor(F.col(value) / BUCKET_WIDTH))
    on = (left["_bucket"] == right["_bucket"]) & F.col(value).between(right[low], right[high])
    for k in keys:
        on = on & (left[k] == right[f"_r_{k}"])
    joined = left.join(right, on, "left")
    return joined.drop(left["_bucket"]).drop(right["_bucket"]).drop(*[f"_r_{k}" for k in keys])
