"""Running sums and carried values within groups, safe against one huge group.

Both follow the plan of ``numbering``: a window per group while every group fits one task.
Beyond that, groups are cut into slices in their order.  Each slice is worked on by itself,
and a small table with one row per slice hands on what the slices before it come to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearage.operators.numbering import fits_one_task, in_slices, largest_group


def _is_small(df: DataFrame, keys: Sequence[str], bound: int | None) -> bool:
    return fits_one_task(largest_group(df, keys) if bound is None else bound)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str,
                bound: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` from the group's first row in ``order`` up to this one.

    ``order`` must leave only identical rows tied.  ``bound`` is a number of rows that no group
    exceeds, where the caller knows one; otherwise the groups are counted.
    """
    kind = dict(df.dtypes)[value]
    if _is_small(df, keys, bound):
        window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(name, F.sum(value).over(window).cast(kind))
    keys = list(keys)
    sliced = in_slices(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum"))
                    .select(*keys, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier")))
    within = Window.partitionBy(*keys, "_slice").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (sliced.withColumn("_within", F.sum(value).over(within)).join(totals, [*keys, "_slice"])
                  .withColumn(name, (F.col("_within") + F.col("_earlier")).cast(kind))
                  .drop("_slice", "_pos", "_within", "_earlier"))


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str],
               bound: int | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with the last value before them in their group's ``order``.

    Nulls before a group's first value stay.  ``order`` and ``bound`` are as in ``running_sum``.
    """
    def last(window) -> dict[str, Column]:
        return {c: F.last(c, ignorenulls=True).over(window) for c in columns}

    if _is_small(df, keys, bound):
        return df.withColumns(last(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    keys = list(keys)
    sliced = in_slices(df, keys, order)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = sliced.groupBy(*keys, "_slice").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(c) for c in columns])
    carried = ends.select(*keys, "_slice", *[c.alias(f"_earlier_{name}") for name, c in last(earlier).items()])
    within = sliced.withColumns(last(Window.partitionBy(*keys, "_slice").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)))
    return (within.join(carried, [*keys, "_slice"])
                  .withColumns({c: F.coalesce(c, f"_earlier_{c}") for c in columns})
                  .drop("_slice", "_pos", *[f"_earlier_{c}" for c in columns]))
