"""Rows that should agree: two loads of the sources, and tax ids of the same person."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearage.functions import tax_id_digits


def _fingerprints(df: DataFrame, table: str) -> list[Column]:
    """Two independent hashes of a table's row, as numbers that can be added up.

    Null marks are hashed too, since a null by itself leaves a hash as it was.
    """
    values = [x for c in sorted(df.columns) for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), F.lit(table), *values).cast("decimal(38,0)").alias(f"hash_{seed}") for seed in (1, 2)]


def changed_cases(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """``(case_id, change)`` for the cases that differ between two loads.

    Each load maps names to tables with a ``case_id``, ``cases`` among them.  A case is
    ``added`` or ``removed`` with its row in ``cases``, and ``changed`` if any of its rows
    differ in a value or in how often they occur.  Nulls are equal; order does not matter.

    Rows become hashes, added up per case with opposite signs for the two loads, so equal
    loads cancel out.  Sums are combined within each task, and no row leaves it: a large case
    sends one line a task.  A change goes unnoticed only if both 64-bit hashes cancel.
    """
    def signed(tables: Mapping[str, DataFrame], sign: int) -> list[DataFrame]:
        return [df.select("case_id", F.lit(name).alias("name"), F.lit(sign).alias("sign"), *_fingerprints(df, name))
                for name, df in tables.items()]

    rows = reduce(DataFrame.unionByName, signed(before, -1) + signed(after, 1))
    is_case = F.col("name") == "cases"
    sums = rows.groupBy("case_id").agg(
        F.max(is_case & (F.col("sign") < 0)).alias("was"), F.max(is_case & (F.col("sign") > 0)).alias("is"),
        *[F.sum(F.col(f"hash_{seed}") * F.col("sign")).alias(f"left_{seed}") for seed in (1, 2)])
    change = (F.when(F.col("is") & ~F.col("was"), "added").when(F.col("was") & ~F.col("is"), "removed")
              .when(F.col("was") & F.col("is") & ((F.col("left_1") != 0) | (F.col("left_2") != 0)), "changed"))
    return sums.select("case_id", change.alias("change")).where("change IS NOT NULL")


def similar_tax_ids(persons: DataFrame) -> DataFrame:
    """Pairs of tax ids that one typing error turns into each other, with their persons.

    An error is a character replaced, left out, added, or swapped with its neighbour.  Two such
    ids are equal once the right character is taken out of each.  So every id is listed under
    itself and under itself without each of its characters, ids that meet there are compared,
    and others never are.
    """
    ids = persons.select(tax_id_digits("persons_born_number").alias("id")).where("id != ''").groupBy("id").agg(F.count("*").alias("persons"))
    listed = ids.select("id", "persons", F.posexplode(F.expr(
        "transform(sequence(0, length(id)), i -> if(i = 0, id, concat(left(id, i - 1), substring(id, i + 1))))")).alias("at", "rest"))
    one, two = (listed.select("rest", *[F.col(c).alias(f"{c}_{n}") for c in ("id", "persons", "at")]) for n in (1, 2))
    first = F.least("at_1", "at_2")
    swapped = F.concat(F.substring("id_1", F.lit(1), first - 1), F.substring("id_1", first + 1, F.lit(1)),
                       F.substring("id_1", first, F.lit(1)), F.substring("id_1", first + 2, F.length("id_1")))
    one_error = (F.levenshtein("id_1", "id_2") == 1) | ((first > 0) & (swapped == F.col("id_2")))
    return one.join(two, "rest").where(F.col("id_1") < F.col("id_2")).where(one_error).select(
        F.col("id_1").alias("tax_id_1"), F.col("id_2").alias("tax_id_2"), "persons_1", "persons_2").distinct()
