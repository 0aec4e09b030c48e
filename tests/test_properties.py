"""Properties of the matching and the date repair."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrearage.functions import swap_day_month
from arrearage.plans import queries as q
from tests.conftest import data_dir


@settings(max_examples=10, deadline=None)
@given(days=st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)),
                     min_size=1, max_size=30))
def test_swapping_twice_restores_a_padded_date(spark, days):
    texts = [d.strftime("%d.%m.%Y") for d in days]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(swap_day_month(swap_day_month(F.col("t")))).collect()] == texts


def test_matches_per_case_are_the_smaller_count(spark):
    odd = os.path.join(data_dir(), "odd")
    matched = q.matched_payments(spark, odd)
    payments = q.month_payments(spark, odd).groupBy("case_id").agg(F.count("*").alias("p"))
    invoices = q.paid_invoice_ranks(spark, odd).groupBy("case_id").agg(F.count("*").alias("i"))
    pairs = matched.groupBy("case_id").agg(F.count("*").alias("m"))
    both = payments.join(invoices, "case_id").join(pairs, "case_id", "left").fillna(0, ["m"])
    assert both.where(F.col("m") != F.least("p", "i")).count() == 0
    assert pairs.join(both, "case_id", "left_anti").count() == 0
    assert matched.count() == matched.select("invoice_id").distinct().count()
    ranked = q.payment_ranks(spark, odd)
    used = matched.join(ranked.select("case_id", "payment_id", "rn_pg").distinct(),
                        ["case_id", "payment_id"], "left_anti")
    assert used.count() == 0
    assert ranked.count() == ranked.select("case_id", "rn_pg").distinct().count()
