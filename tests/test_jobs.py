"""Queries without reference SQL: brute-force checks, round trips and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arrearage.config import DEFAULT_MONTH_ENDS
from arrearage.plans import queries as q
from arrearage.schemas import OUTPUTS, columns_of
from arrearage.sources.tables import SourceSchemaError, read_source
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.001")


def as_set(df):
    return sorted(map(str, df.collect()))


def test_build_stores_every_stage_and_reruns_cleanly(spark, odd, scratch):
    first = {r.model: r.row_count for r in q.commission_build(spark, odd, folder=scratch).collect()}
    assert len(first) == 12
    for name, rows in first.items():
        assert getattr(q, name)(spark, odd).count() == rows
        stored = spark.read.parquet(f"{scratch}/{name}")
        assert stored.count() == rows
        assert [c for c, _ in columns_of(OUTPUTS[name])] == stored.columns
    # A stop part-way leaves a stage half written; a rerun replaces it.
    shutil.rmtree(f"{scratch}/aged_invoices")
    again = {r.model: r.row_count for r in q.commission_build(spark, odd, folder=scratch).collect()}
    assert again == first
    fact = spark.read.parquet(f"{scratch}/commission_fact")
    assert as_set(fact) == as_set(q.commission_fact(spark, odd))


def test_case_history_equals_each_month(spark, odd):
    history = q.case_commission_history(spark, odd)
    for d in DEFAULT_MONTH_ENDS:
        fact = q.commission_fact(spark, odd, as_of=d)
        alone = fact.groupBy("case_id").agg(
            F.count("*").alias("fact_rows"),
            F.coalesce(F.sum("payed_capital_proporcional"), F.lit(0)).cast("decimal(18,2)").alias("prorated"),
            F.coalesce(F.sum("valor_comissao"), F.lit(0)).cast("decimal(18,2)").alias("commission"))
        assert as_set(history.where(F.col("as_of") == d).drop("as_of")) == as_set(alone)


def test_ageing_trend_equals_runs_per_date(spark, odd):
    trend = q.ageing_trend(spark, odd)
    for d in DEFAULT_MONTH_ENDS:
        alone = q.paid_by_band(spark, odd, as_of=d)
        assert as_set(trend.where(F.col("as_of") == d).drop("as_of")) == as_set(alone)


def test_quarantine_splits_every_row(spark, odd, scratch):
    bad = q.invoice_quarantine(spark, odd, out=scratch)
    validated = spark.read.parquet(f"{scratch}/outcome=validated")
    total = read_source(spark, odd, "invoices").count()
    assert bad.count() + validated.count() == total
    assert bad.where(F.col("reasons") == "").count() == 0
    copies = read_source(spark, odd, "invoices").groupBy(*read_source(spark, odd, "invoices").columns).count()
    extra = copies.agg(F.sum(F.col("count") - 1)).first()[0]
    assert bad.where(F.col("reasons").contains("repeated_row")).count() == extra


def test_rate_band_conflicts_brute_force(spark, odd):
    as_of = dt.date(2026, 4, 30)
    bands = [r for r in read_source(spark, odd, "rate_bands").collect()
             if r.date_from is not None and r.date_to is not None and r.date_from <= as_of <= r.date_to]
    expected = []
    for i, a in enumerate(bands):
        for b in bands[i + 1:]:
            if a.client_id == b.client_id and a.dpd_on_payment_day_from <= b.dpd_on_payment_day_to \
                    and b.dpd_on_payment_day_from <= a.dpd_on_payment_day_to:
                x = (a.dpd_on_payment_day_from, a.dpd_on_payment_day_to, a.commission_rate)
                y = (b.dpd_on_payment_day_from, b.dpd_on_payment_day_to, b.commission_rate)
                lo, hi = min(x, y), max(x, y)
                expected.append((a.client_id, *lo, *hi))
    got = sorted(tuple(r) for r in q.rate_band_conflicts(spark, odd).collect())
    assert got == sorted(expected)


def test_approximate_counts_within_bounds(spark, odd):
    fact = q.commission_fact(spark, odd).where(F.col("valor_comissao").isNotNull())
    tax = F.translate("persons_born_number", ".-/ ", "")
    exact = {r.fase: (r.rows, r.d) for r in fact.groupBy("fase").agg(
        F.count("*").alias("rows"), F.countDistinct(tax).alias("d")).collect()}
    for r in q.approx_debtors_by_band(spark, odd).collect():
        rows, d = exact[r.fase]
        assert r.rows == rows
        assert (r.debtors == d) if d < 100 else abs(r.debtors - d) <= 0.05 * d
    inv = read_source(spark, odd, "invoices").join(read_source(spark, odd, "cases"), "case_id")
    code = q.title_codes(spark, odd).select("invoice_id", "codigo_titulo").distinct()
    for r in q.approx_title_codes(spark, odd).collect():
        rows = inv.where(F.col("client_id") == r.client_id)
        assert r.invoices == rows.count()
        pairs = (rows.select("invoice_id", "case_id").join(code, "invoice_id")
                 .where("codigo_titulo <> ''").select("case_id", F.lower("codigo_titulo")).distinct().count())
        assert abs(r.title_codes - pairs) <= 0.02 * pairs


def test_quantiles_have_the_right_rank(spark, odd):
    aged = q.aged_invoices(spark, odd)
    for r in q.dpd_quantiles_by_band(spark, odd).collect():
        values = sorted(x[0] for x in aged.where(F.col("fase") == r.fase).select("dpd_final").collect()
                        if x[0] is not None)
        assert r.known == len(values)
        if not values:
            assert r.median_dpd is None and r.p90_dpd is None
            continue
        for got, p in ((r.median_dpd, 0.5), (r.p90_dpd, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - p * len(values)) for k in ranks) <= max(1, 0.01 * len(values))


def test_missing_column_fails(spark, scratch):
    # A made-up cases file lacking most columns.
    spark.createDataFrame([(1, 2)], "case_id bigint, client_id int").write.parquet(f"{scratch}/cases.parquet")
    with pytest.raises(SourceSchemaError):
        read_source(spark, scratch, "cases")


def test_uncastable_values_fail(spark, scratch):
    # Made-up cases stored with text ids, one of them not a number.
    spark.createDataFrame([("7", 516, "r", None, 1, "12"), ("x", 516, "r", None, 1, None)],
                          "case_id string, client_id int, ref_number string, client_ref_number string, "
                          "case_statute_id int, debtor_id string").write.parquet(f"{scratch}/cases.parquet")
    cases = read_source(spark, scratch, "cases")
    assert dict(cases.dtypes)["case_id"] == "bigint"
    with pytest.raises(Exception, match="cannot read x as bigint"):
        cases.select("case_id").collect()
    assert cases.select("debtor_id").collect()[0][0] == 12


def test_unconvertible_types_fail_at_once(spark, scratch):
    # A made-up persons file whose id is stored as an array.
    spark.range(1).selectExpr("array(id) AS persons_id", "'1' AS persons_born_number") \
        .write.parquet(f"{scratch}/persons.parquet")
    with pytest.raises(SourceSchemaError):
        read_source(spark, scratch, "persons")


def test_load_sources_counts_rows(spark, odd):
    got = {r.table_name: r.row_count for r in q.load_sources(spark, odd).collect()}
    for name, rows in got.items():
        assert rows == pq.ParquetFile(os.path.join(odd, f"{name}.parquet")).metadata.num_rows
