"""Parallel extracts from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """``WHERE`` clauses splitting ``[lower, upper]`` of a numeric key into even ranges.

    The first range also takes nulls and values below ``lower``, the last values
    above ``upper``, so every row is read exactly once whatever the bounds.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    span = upper - lower + 1
    partitions = min(partitions, span)
    cuts = [lower + (span * i) // partitions for i in range(1, partitions)]
    preds = []
    prev = None
    for cut in cuts + [None]:
        if prev is None and cut is None:
            preds.append("1 = 1")
        elif prev is None:
            preds.append(f"{column} < {cut} OR {column} IS NULL")
        elif cut is None:
            preds.append(f"{column} >= {prev}")
        else:
            preds.append(f"{column} >= {prev} AND {column} < {cut}")
        prev = cut
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read a table, or a parenthesised query with an alias, in parallel key ranges.

    Each range becomes one task with its own connection, so the database sees
    ``partitions`` concurrent range scans on ``key`` (ideally indexed) instead of one
    full scan through a single connection.
    """
    props = {"fetchsize": str(fetch_size)}
    props.update(properties or {})
    return spark.read.jdbc(url, table, predicates=range_predicates(key, lower, upper, partitions),
                           properties=props)
