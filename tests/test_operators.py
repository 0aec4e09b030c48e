"""Generic operators: both plans of each size-checked operator give the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from arrearage.operators import (dedup_losers, dedup_with_passthrough, number_within, positional_match,
                                 range_join)
from arrearage.sources.jdbc import range_predicates


def skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = [(0 if rnd.random() < 0.4 else rnd.randint(1, 50), rnd.randint(0, 300), i) for i in range(n)]
    rows += rows[:40]  # exact copies
    return spark.createDataFrame(rows, "g long, v int, id long")


def test_numbering_plans_agree(spark):
    df = skewed(spark)
    order = [F.col("v").asc(), F.col("id").asc()]
    window = number_within(df, ["g"], order, "n")
    spread = number_within(df, ["g"], order, "n", max_group_rows=0)
    assert sorted(map(tuple, window.collect())) == sorted(map(tuple, spread.collect()))
    per_group = spread.groupBy("g").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"),
                                        F.countDistinct("n").alias("d"))
    assert per_group.where("lo <> 1 OR hi <> c OR d <> c").count() == 0


def test_positional_match_pairs_each_row_once(spark):
    left = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (2, 20)], "k long, a int")
    right = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (2, 8), (3, 9)], "k long, b int")
    got = positional_match(left, right, "k", [F.col("a").asc()], [F.col("b").asc()], "rl", "rr")
    assert sorted((r.k, r.a, r.b) for r in got.collect()) == [(1, 10, 5), (1, 11, 6), (2, 20, 7)]


def test_range_join_plans_agree(spark):
    values = spark.createDataFrame([(i, v) for i, v in enumerate([None, -5, 0, 1, 30, 31, 45, 99999, 100000, 500])],
                                   "id int, v int")
    bands = spark.createDataFrame([(1, 30, "a"), (30, 60, "b"), (61, 90, "c"), (1801, 99999, "o"), (50, 40, "x"),
                                   (1, 30, "a")], "lo int, hi int, tag string")
    broadcast = range_join(values, bands, "v", "lo", "hi")
    bucketed = range_join(values, bands, "v", "lo", "hi", max_broadcast_rows=0)
    a, b = sorted(map(str, broadcast.collect())), sorted(map(str, bucketed.collect()))
    assert a == b
    assert broadcast.where("v = 30").count() == 3 and broadcast.where("v IS NULL").first().tag is None


def test_range_join_with_keys(spark):
    values = spark.createDataFrame([(1, 10), (2, 10)], "k int, v int")
    bands = spark.createDataFrame([(1, 0, 20, "one"), (2, 5, 9, "two")], "k int, lo int, hi int, tag string")
    for limit in (100, 0):
        got = sorted((r.k, r.tag) for r in range_join(values, bands, "v", "lo", "hi", keys=["k"],
                                                       max_broadcast_rows=limit).collect())
        assert got == [(1, "one"), (2, None)]


def dedup_input(spark):
    rows = [(1, "A", 5, 10), (1, "a", 40, 11), (1, "A", -3, 12), (1, None, 1, 13), (1, None, 1, 13), (1, "", 2, 14),
            (2, "B", -9, 20), (2, "B", -2, 21), (3, "C", None, 30), (3, "C", -2, 31), (3, "C", -2, 31)]
    return spark.createDataFrame(rows, "case_id long, code string, dpd int, invoice_id long")


ORDER = (("dpd", True, True), ("invoice_id", False, True))


def dedup(df):
    eligible = F.col("code").isNotNull() & (F.col("code") != "")
    return dedup_with_passthrough(df, [F.col("case_id"), F.lower(F.col("code"))], eligible, ORDER, "rn")


def test_dedup_keeps_best_and_passes_uncoded(spark):
    got = sorted((r.invoice_id, r.rn) for r in dedup(dedup_input(spark)).collect())
    assert got == [(11, 1), (13, 1), (13, 1), (14, 1), (21, 1), (31, 1)]


def test_dedup_is_idempotent(spark):
    once = dedup(dedup_input(spark)).drop("rn")
    assert sorted(map(str, dedup(once).drop("rn").collect())) == sorted(map(str, once.collect()))


def test_dedup_losers_account_for_every_coded_row(spark):
    df = dedup_input(spark)
    coded = df.where("code IS NOT NULL AND code <> ''")
    losers = dedup_losers(coded, [F.col("case_id"), F.lower(F.col("code"))],
                          [F.col("dpd").desc_nulls_last(), F.col("invoice_id").asc()],
                          coded.columns, "invoice_id", "kept")
    got = sorted((r.invoice_id, r.kept) for r in losers.collect())
    assert got == [(10, 11), (12, 11), (20, 21), (30, 31), (31, 31)]
    assert losers.count() + dedup(coded).count() == coded.count()


def test_range_predicates_cover_every_key():
    preds = range_predicates("id", 1, 100, 7)
    assert len(preds) == 7 and "IS NULL" in preds[0] and preds[-1].startswith("id >=")
    for key in (-5, 1, 14, 15, 50, 100, 1000):
        hits = [p for p in preds if eval(p.replace("id", str(key)).replace(" AND ", " and ")
                                         .replace(" OR ", " or ").replace(f"{key} IS NULL", "False"))]
        assert len(hits) == 1
