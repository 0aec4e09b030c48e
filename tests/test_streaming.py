"""Streams end equal to the batch queries, whatever the batches, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from arrearage.config import RunConfig
from arrearage.plans import queries as q
from arrearage.sources.tables import read_source
from arrearage.streaming import daily_collections_stream, intake, invoice_parse_stream, month_payments_stream, promise_answers
from tests.conftest import data_dir
from tests.test_settlement import promises_by_hand

CFG = RunConfig(516, dt.date(2026, 4, 30))


def as_set(df):
    return sorted(map(str, df.collect()))


def land(source: str, folder: str, name: str, parts: int, order: str | None) -> list[str]:
    """Copy a source into ``parts`` files in arrival order, as a landing folder would get them."""
    table = pq.read_table(source)
    if order:
        table = table.sort_by([(order, "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def test_payment_stream_restarts_without_loss_or_repeats(spark, landing, scratch):
    src = os.path.join(data_dir(), "odd")
    os.makedirs(landing)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = land(os.path.join(src, "payments.parquet"), staged, "payments", 6, "payment_insert_date")
    cases = read_source(spark, src, "cases")
    out = os.path.join(scratch, "out")
    for f in files[:3]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    month_payments_stream(spark, cases, landing, out, CFG, files_per_batch=1)
    for f in files[3:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    result = month_payments_stream(spark, cases, landing, out, CFG, files_per_batch=2)
    assert as_set(result.select(*q.month_payments(spark, src).columns)) == as_set(q.month_payments(spark, src))
    again = month_payments_stream(spark, cases, landing, out, CFG)
    assert again.count() == result.count()


def test_daily_totals_stream_equals_batch(spark, landing, scratch):
    src = os.path.join(data_dir(), "odd")
    os.makedirs(landing)
    land(os.path.join(src, "payments.parquet"), landing, "payments", 5, "payment_insert_date")
    cases = read_source(spark, src, "cases")
    out = os.path.join(scratch, "daily")
    got = daily_collections_stream(spark, cases, landing, out, CFG, files_per_batch=1)
    assert as_set(got) == as_set(q.daily_collections(spark, src))
    again = daily_collections_stream(spark, cases, landing, out, CFG)
    assert as_set(again) == as_set(got)


def test_invoice_parse_stream_equals_batch(spark, landing, scratch):
    src = os.path.join(data_dir(), "odd")
    os.makedirs(landing)
    land(os.path.join(src, "invoices.parquet"), landing, "invoices", 3, None)
    got = invoice_parse_stream(spark, landing, os.path.join(scratch, "parsed"), files_per_batch=1)
    batch = q.title_codes(spark, src).join(q.description_date_texts(spark, src), "invoice_id") \
        .join(q.due_date_repair(spark, src).select("invoice_id", "data_vencimento"), "invoice_id") \
        .join(q.description_dpd(spark, src), "invoice_id")
    assert got.count() == read_source(spark, src, "invoices").count()
    assert as_set(got.distinct()) == as_set(batch.select(*got.columns).distinct())


@pytest.fixture()
def stops_midway(monkeypatch):
    """Streams are stopped once their first batch is done; call the fixture to let them run again."""
    def stop(query):
        while query.isActive and not query.recentProgress:
            time.sleep(0.05)
        query.stop()

    monkeypatch.setattr(intake, "run_once", stop)
    return monkeypatch.undo


def test_streams_go_on_after_a_stop(spark, landing, scratch, stops_midway):
    src = os.path.join(data_dir(), "odd")
    os.makedirs(landing)
    land(os.path.join(src, "payments.parquet"), landing, "payments", 8, "payment_insert_date")
    cases = read_source(spark, src, "cases")
    runs = {"month_payments": month_payments_stream, "daily_collections": daily_collections_stream}
    for name, run in runs.items():
        run(spark, cases, landing, os.path.join(scratch, name), CFG, files_per_batch=1)
    stops_midway()
    for name, run in runs.items():
        got = run(spark, cases, landing, os.path.join(scratch, name), CFG, files_per_batch=3)
        assert as_set(got) == as_set(getattr(q, name)(spark, src))


@pytest.mark.parametrize("first", ["promises", "payments"])
def test_promises_are_answered_in_any_order_of_arrival(spark, landing, scratch, stops_midway, first):
    """One table comes first, then, after a stop, the other."""
    src = os.path.join(data_dir(), "odd")
    os.makedirs(landing)
    expected = promises_by_hand(spark, src)
    out, folders = os.path.join(scratch, "answers"), ((landing, "promises*.parquet"), (landing, "payments*.parquet"))
    order = {"promises": "contact_date", "payments": "payment_insert_date"}
    land(os.path.join(src, f"{first}.parquet"), landing, first, 4, order.pop(first))
    promise_answers(spark, *folders, out, CFG, files_per_batch=1)
    stops_midway()
    before = promise_answers(spark, *folders, out, CFG).where("payment_id IS NULL").count()
    assert before == (len(expected) if first == "promises" else 0)
    [(second, column)] = order.items()
    land(os.path.join(src, f"{second}.parquet"), landing, second, 3, column)
    got = promise_answers(spark, *folders, out, CFG, files_per_batch=2).collect()
    assert {tuple(r[:4]): (r.payment_date, r.payment_id, r.payed_capital) if r.payment_id is not None else None for r in got} == expected
    assert len(got) == len(expected)


def test_alerts_and_answers_cover_all_promises(spark):
    src = os.path.join(data_dir(), "sf0.001")
    expected = promises_by_hand(spark, src)
    broken = {tuple(r) for r in q.broken_promise_alerts(spark, src).collect()}
    answered = {tuple(r[:4]): tuple(r[4:]) for r in q.promise_payment_stream(spark, src).collect()}
    assert broken == {p for p, paid in expected.items() if paid is None and p[2] < CFG.as_of}
    assert answered == {p: (paid[1], paid[0], paid[2]) for p, paid in expected.items() if paid}
