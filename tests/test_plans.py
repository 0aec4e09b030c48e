"""Physical plans: no Python in the hot path, no cartesian products, pushed filters,
and the same rows whichever plan a size check picks."""

from __future__ import annotations

import importlib
import os

import pytest
from pyspark.sql import functions as F

from arrearage.operators import numbering, splittable_join
from arrearage.plans import queries as q
from arrearage.plans.reference_sql import COMMISSION_ROWS_SQL, DEBTOR_COLUMNS, reference_queries
from arrearage.schemas import SOURCE_NAMES
from tests.conftest import data_dir
from tests.helpers import assert_same


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", ["commission_fact", "all_clients_commission", "ageing_trend"])
def test_no_python_or_cartesian(spark, folder, name):
    text = plan_text(getattr(q, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert bad not in text


def test_band_join_is_broadcast(spark, folder):
    text = plan_text(q.commission_fact(spark, folder))
    assert "BroadcastNestedLoopJoin" in text


def test_month_filter_reaches_the_scan(spark, folder):
    text = plan_text(q.month_payments(spark, folder))
    assert "GreaterThanOrEqual(payment_date,2026-04-01)" in text and "LessThan(payment_date,2026-05-01)" in text


@pytest.mark.parametrize("name", ["aged_invoices", "description_parse_audit", "approx_title_codes"])
def test_description_is_not_shuffled(spark, folder, name):
    text = plan_text(getattr(q, name)(spark, folder))
    exchanges = [b for b in text.split("\n\n") if ") Exchange" in b.split("\n")[0]]
    assert exchanges and all("description#" not in b for b in exchanges)


def test_hot_case_numbering_gives_the_same_match(spark, monkeypatch):
    odd = os.path.join(data_dir(), "odd")
    monkeypatch.setattr(numbering, "MAX_GROUP_ROWS", 0)
    sql = reference_queries()
    for name in ("matched_payments", "paid_invoice_ranks", "payment_ranks"):
        assert_same(getattr(q, name)(spark, odd), odd, sql[name])


def test_fallback_plans_give_the_same_fact(spark, monkeypatch):
    odd = os.path.join(data_dir(), "odd")
    monkeypatch.setattr(numbering, "MAX_GROUP_ROWS", 0)
    monkeypatch.setattr(importlib.import_module("arrearage.operators.range_join"), "MAX_BROADCAST_ROWS", 0)
    df = q.commission_fact(spark, odd)
    assert "BroadcastNestedLoopJoin" not in plan_text(df)
    assert "description" not in plan_text(df)  # read once, before the numbering
    assert_same(df.drop(*DEBTOR_COLUMNS), odd, COMMISSION_ROWS_SQL)


@pytest.fixture()
def small_shuffles(spark):
    """Settings under which a few kilobytes count as a large partition."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "32",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def split_joins(df) -> list[str]:
    """The joins of an executed frame that adaptive execution split."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [line for line in plan.splitlines() if "skew=true" in line]


def test_a_large_key_is_split_against_a_grouped_lookup(spark, small_shuffles):
    rows = spark.range(0, 60_000, 1, 12).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("k"),
                                                 F.xxhash64("id").alias("v"))
    joined = splittable_join(rows, rows.groupBy("k").agg(F.count("*").alias("n")), ["k"])
    assert sum(r.n for r in joined.collect()) == 20_000 ** 2 + 40_000
    assert split_joins(joined)


def test_a_large_case_is_split(spark, scratch, small_shuffles):
    for name in SOURCE_NAMES:
        source = spark.read.parquet(os.path.join(data_dir(), "sf0.01", f"{name}.parquet"))
        source.repartition(12).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    invoices = q.aged_invoices(spark, scratch)
    assert_same(invoices, os.path.join(data_dir(), "sf0.01"), reference_queries()["aged_invoices"])
    assert split_joins(invoices)


def test_results_do_not_depend_on_partition_count(spark):
    odd = os.path.join(data_dir(), "odd")
    before = sorted(map(str, q.commission_fact(spark, odd).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(str, q.commission_fact(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
