"""Numbering rows 1, 2, ... within groups, safe against one huge group.

A ``row_number`` window sends each group to one task.  That is the fastest plan
while every group is small, so it is used when the largest group (counted on the
input, or bounded by the caller) stays under a limit.
Beyond it, rows are range-partitioned on the group key *and* the sort key, so a
hot group is spread over many tasks; each task numbers its slice locally and a
small per-(group, slice) table of counts supplies every slice's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearage.sources.storage import storage_root

# Largest group numbered inside a single task.
MAX_GROUP_ROWS = 2_000_000


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest group; partial counts are combined before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0


def fits_one_task(group_rows: int, max_group_rows: int | None = None) -> bool:
    return group_rows <= (MAX_GROUP_ROWS if max_group_rows is None else max_group_rows)


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                  bound: int | None = None, max_group_rows: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per group of ``keys`` in ``order``.

    ``order`` holds sort expressions such as ``F.col("d").asc_nulls_first()``; rows
    that tie on it get consecutive numbers in an arbitrary order, so callers add
    tie-breakers until only identical rows can tie.  ``bound`` is a number of rows that no
    group exceeds, where the caller knows one; otherwise the groups are counted.
    ``max_group_rows`` defaults to ``MAX_GROUP_ROWS``.
    """
    if fits_one_task(largest_group(df, keys) if bound is None else bound, max_group_rows):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, F.row_number().over(window))
    return _number_spread(df, list(keys), list(order), name)


def in_slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` cut into slices along ``keys`` and ``order``: ``_slice``, and ``_pos`` that grows within it."""
    spark = df.sparkSession
    storage_root(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    full_order = [*[F.col(k).asc() for k in keys], *order]
    # Slice numbers and positions are fixed by a reliable checkpoint, so a
    # recomputed task can never renumber rows the offsets were computed from.
    return (df.repartitionByRange(parts, *full_order)
              .sortWithinPartitions(*full_order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))


def _number_spread(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    sliced = in_slices(df, keys, order)
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = (sliced.groupBy(*keys, "_slice")
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
                  .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                  .drop("_n"))
    numbered = sliced.join(runs, [*keys, "_slice"])
    return (numbered.withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
                    .drop("_slice", "_pos", "_first", "_before"))
