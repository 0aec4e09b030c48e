"""Keeping the best row per group, with pass-through rows and an audit of losers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[Column], order: Sequence[Column],
              rank_name: str | None = None) -> DataFrame:
    """One row per group of ``keys``: the first in ``order``.

    Written as ``row_number() = 1`` so that Spark inserts a partial group limit before
    the shuffle: each map task forwards at most one row per group, so a hot group
    costs no more network than a small one.
    """
    rn = rank_name or "_rn"
    window = Window.partitionBy(*keys).orderBy(*order)
    best = df.withColumn(rn, F.row_number().over(window)).where(F.col(rn) == 1)
    return best if rank_name else best.drop(rn)


def ascending_key(order: Sequence[tuple[str, bool, bool]]) -> Column:
    """A struct whose ascending order is the given sort order.

    ``order`` lists ``(whole-number column, descending, nulls_last)``.  Each column becomes a
    null flag and a null-free value (its bits inverted when descending, which can't
    overflow), so plain struct comparison - as ``min`` does - reproduces the requested order.
    """
    parts = []
    for i, (name, descending, nulls_last) in enumerate(order):
        c = F.col(name)
        flag = c.isNull() if nulls_last else c.isNotNull()
        value = c.cast("long")
        value = F.coalesce(F.bitwise_not(value) if descending else value, F.lit(0).cast("long"))
        parts += [flag.alias(f"n{i}"), value.alias(f"v{i}")]
    return F.struct(*parts)


def dedup_with_passthrough(df: DataFrame, keys: Sequence[Column], eligible: Column,
                           order: Sequence[tuple[str, bool, bool]], rank_name: str) -> DataFrame:
    """Keep the best ``eligible`` row per group of ``keys``; pass every other row through.

    One aggregation does both.  Eligible rows group by ``keys`` and keep the minimum of
    ``(sort key, row)``; other rows group by the whole row, keeping a copy count, and
    are expanded back to as many copies.  Partial aggregation runs before the shuffle,
    so a hot group sends one row per task, and the input is read once.  Output rows
    carry ``rank_name = 1``.
    """
    columns = df.columns
    row = F.struct(*[F.col(c) for c in columns])
    is_kept = F.coalesce(eligible, F.lit(False))
    group = [F.when(is_kept, k).alias(f"_g{i}") for i, k in enumerate(keys)]
    group.append(F.when(~is_kept, row).alias("_whole"))
    best = F.min(F.when(is_kept, F.struct(ascending_key(order).alias("k"), row.alias("r"))))
    grouped = df.groupBy(*group).agg(best.alias("_best"), F.count(F.lit(1)).alias("_n"),
                                     F.max(is_kept.cast("int")).alias("_kept"))
    copies = F.when(F.col("_kept") == 1, F.lit(1)).otherwise(F.col("_n")).cast("int")
    expanded = grouped.select(F.coalesce("_best.r", "_whole").alias("_row"), F.explode(F.sequence(F.lit(1), copies)))
    return expanded.select(*[F.col("_row").getField(c).alias(c) for c in columns]) \
        .withColumn(rank_name, F.lit(1))


def dedup_losers(df: DataFrame, keys: Sequence[Column], order: Sequence[Column],
                 row_columns: Sequence[str], id_column: str, kept_name: str) -> DataFrame:
    """Every row ``keep_best`` drops, with the kept row's ``id_column`` as ``kept_name``.

    Identical rows are first collapsed into one row with a count (combined map-side),
    then joined to the winners.  The winner's own row is emitted one time fewer than it
    occurs, every other row as often as it occurs, so together with the winners each
    input row is accounted for exactly once.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select(*row_columns, *[k.alias(n) for k, n in zip(keys, key_names)])
    winners = keep_best(keyed, [F.col(n) for n in key_names], order)
    winners = winners.select(*key_names, F.struct(*row_columns).alias("_win"))
    copies = keyed.groupBy(*row_columns, *key_names).agg(F.count(F.lit(1)).alias("_copies"))
    joined = copies.join(winners, key_names)
    is_winner = F.struct(*row_columns).eqNullSafe(F.col("_win"))
    repeat = (F.col("_copies") - F.when(is_winner, 1).otherwise(0)).cast("int")
    losers = joined.where(repeat > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), repeat)))
    return losers.select(*row_columns, F.col("_win").getField(id_column).alias(kept_name))
