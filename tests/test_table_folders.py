"""Queries over tables as production keeps them: many files, rewritten, or with nothing to report."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from arrearage.plans import queries as q
from arrearage.schemas import SOURCE_NAMES
from arrearage.sources.tables import read_source
from arrearage.streaming.intake import parse_descriptions
from tests.conftest import data_dir

EMPTY_MONTH = dt.date(2020, 2, 29)
STREAMS = {"month_payments_stream": "month_payments", "daily_collections_stream": "daily_collections", "invoice_parse_stream": None}


def as_set(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def tables(scratch):
    """A copy of the small tables that a test may change."""
    for name in SOURCE_NAMES:
        shutil.copyfile(os.path.join(data_dir(), "sf0.001", f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    return scratch


def rewrite(spark, tables, name, change, files=1):
    """Store a source anew, as a folder of files."""
    path = os.path.join(tables, f"{name}.parquet")
    fresh = f"{path}.new"
    change(spark.read.parquet(path)).repartition(files).write.parquet(fresh)
    os.rename(path, f"{path}.old")
    os.rename(fresh, path)


def batch_result(spark, tables, stream, **options):
    """What the stream must come to once every row has arrived."""
    if stream == "invoice_parse_stream":
        return as_set(parse_descriptions(read_source(spark, tables, "invoices")))
    return as_set(getattr(q, STREAMS[stream])(spark, tables, **options))


@pytest.mark.parametrize("stream", STREAMS)
def test_streams_equal_batch_queries(spark, tables, stream):
    """For a single file, a smaller one in its place, a folder, more files in it, and a folder written anew."""
    run, source = getattr(q, stream), "invoices" if stream == "invoice_parse_stream" else "payments"
    row_id = f"{source[:-1]}_id"
    assert as_set(run(spark, tables)) == batch_result(spark, tables, stream) != []
    single = os.path.join(tables, f"{source}.parquet")
    rewrite(spark, tables, source, lambda df: df.where(f"{row_id} % 2 = 0"), files=12)
    assert as_set(run(spark, tables)) == batch_result(spark, tables, stream) != []
    more = spark.read.parquet(f"{single}.old").where(f"{row_id} % 2 = 1")
    more.write.mode("append").parquet(single)
    assert as_set(run(spark, tables)) == batch_result(spark, tables, stream) != []
    more.where(f"{row_id} % 3 = 1").write.mode("overwrite").parquet(single)
    assert as_set(run(spark, tables)) == batch_result(spark, tables, stream) != []


@pytest.mark.parametrize("stream", ["month_payments_stream", "daily_collections_stream"])
def test_streams_of_an_empty_month(spark, tables, stream):
    assert as_set(getattr(q, stream)(spark, tables, as_of=EMPTY_MONTH)) == batch_result(spark, tables, stream, as_of=EMPTY_MONTH) == []


def test_a_month_rerun_to_nothing_reports_nothing(spark, tables, scratch):
    out, day = os.path.join(scratch, "backfill"), dt.date(2026, 4, 30)
    assert q.month_backfill(spark, tables, dates=[EMPTY_MONTH], out=out).first().fact_rows == 0
    assert q.month_backfill(spark, tables, dates=[day], out=out).first().fact_rows > 0
    rewrite(spark, tables, "invoices", lambda df: df.limit(0))
    assert q.month_backfill(spark, tables, dates=[day], out=out).first().fact_rows == 0


def test_quarantine_of_valid_rows_is_empty(spark, tables):
    bad = [r.invoice_id for r in q.invoice_quarantine(spark, tables).select("invoice_id").distinct().collect()]
    rewrite(spark, tables, "invoices", lambda df: df.where(~F.col("invoice_id").isin(bad)))
    assert q.invoice_quarantine(spark, tables).count() == 0


def test_unreadable_ids_fail_the_load(spark, tables):
    assert q.load_sources(spark, tables).where("table_name = 'persons'").first().row_count > 0
    rewrite(spark, tables, "persons", lambda df: df.withColumn("persons_id", F.lit("x")))
    with pytest.raises(PySparkException, match="cannot read x"):
        q.load_sources(spark, tables).collect()


def test_new_files_in_a_partition_are_read(spark, tables):
    path = os.path.join(tables, "cases.parquet")
    os.rename(path, f"{path}.old")
    cases = spark.read.parquet(f"{path}.old").withColumn("part", F.lit(1))
    cases.write.partitionBy("part").parquet(path)
    count = q.client_cases(spark, tables).count()
    cases.drop("part").write.mode("append").parquet(f"{path}/part=1")
    assert q.client_cases(spark, tables).count() == 2 * count > 0
