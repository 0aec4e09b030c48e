"""Lookups by key: typed attributes, short key lists, and tables with one very common key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys up to this many are sent to every task, 8 bytes each.
MAX_LISTED_KEYS = 1_000_000


def attach_attribute(df: DataFrame, attributes: DataFrame, key: str, type_column: str,
                     type_id: int, value_column: str, name: str,
                     parse: Callable[[Column], Column]) -> DataFrame:
    """Left-join one attribute type to ``df`` as column ``name``.

    The attribute rows are filtered to ``type_id`` and parsed before the join, so only
    ``(key, value)`` pairs are shuffled.  A key with k such rows yields k output rows;
    a key with none keeps its row with a null value.
    """
    values = (attributes.where(F.col(type_column) == type_id)
                        .select(key, parse(F.col(value_column)).alias(name)))
    return df.join(values, key, "left")


def is_short(keys: DataFrame) -> bool:
    """Whether a frame of numeric keys is small enough to be sent to every task."""
    return keys.count() <= MAX_LISTED_KEYS


def listed(keys: DataFrame) -> DataFrame:
    """A frame of numeric keys, broadcast where a count finds them few enough."""
    return F.broadcast(keys) if is_short(keys) else keys


def splittable_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, of equal types on both sides, so that one very common key can be split.

    Adaptive execution splits a large key over several tasks only where the join shuffles
    both sides.  A lookup that was grouped or joined on the same keys would stay as it is
    partitioned; their hash, as one more key, has it shuffled again.
    """
    spread = F.xxhash64(*keys)
    return (df.withColumn("_spread", spread)
              .join(lookup.withColumn("_spread", spread), [*keys, "_spread"], how).drop("_spread"))
