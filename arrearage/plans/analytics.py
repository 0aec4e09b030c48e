"""Reports built on the commission stages: ageing, collections, commission splits.

Every function takes the sources and a ``RunConfig`` and returns the published
columns.  Grouped totals are partial aggregates, so a hot case or band costs at most
one row per task in the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.functions import ageing_band, tax_id_digits, title_code
from arrearage.operators import number_within, range_join, splittable_join
from arrearage.plans import stages
from arrearage.schemas import MONEY
from arrearage.sources.tables import Sources

# Sketches of distinct values have 2 to this power registers: an error of 0.8 %.  Up to some
# thousand values they are exact but for rare collisions.
SKETCH_BITS = 14


def _money_sum(c: str) -> Column:
    """Sum ignoring nulls, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _null_sum(c: str) -> Column:
    """Sum ignoring nulls, null when every value is null."""
    return F.sum(c).cast(MONEY)


def _rows() -> Column:
    return F.count(F.lit(1))


def paid_by_band(src: Sources, cfg: RunConfig) -> DataFrame:
    """Paid amount of the client's invoices per ageing band label."""
    aged = stages.aged_invoices(src, cfg)
    return aged.groupBy("fase").agg(_rows().alias("invoices"), _money_sum("valor_pago").alias("paid_total"))


def portfolio_ageing(src: Sources, cfg: RunConfig) -> DataFrame:
    """Billed, remaining and paid capital per ageing band and payment status."""
    aged = stages.aged_invoices(src, cfg)
    return aged.groupBy("fase", "status_pagamento").agg(
        _rows().alias("invoices"),
        _money_sum("original_capital_total").alias("original_total"),
        _money_sum("actual_capital_total").alias("remaining_total"),
        _money_sum("valor_pago").alias("paid_total"))


def ageing_trend(src: Sources, cfg: RunConfig, dates: Sequence[dt.date]) -> DataFrame:
    """Paid amount per ageing band at each of several run dates, in one pass.

    Invoice totals do not depend on the run date, so they are computed once and
    pre-aggregated per due date; only those few rows are replicated per run date
    before banding.
    """
    totals = stages.invoice_totals(stages.deduped_invoices(src, cfg))
    per_due = totals.groupBy("data_vencimento").agg(_rows().alias("_n"),
                                                    F.sum("valor_pago").alias("_paid"))
    run_dates = F.array(*[F.lit(d) for d in dates])
    per_date = per_due.withColumn("as_of", F.explode(F.array_distinct(run_dates)))
    days = F.datediff(F.col("as_of"), F.col("data_vencimento"))
    banded = per_date.withColumn("fase", ageing_band(days, cfg.ageing_bands))
    return banded.groupBy("as_of", "fase").agg(F.sum("_n").alias("invoices"),
                                               _money_sum("_paid").alias("paid_total"))


def case_commission_history(src: Sources, cfg: RunConfig, dates: Sequence[dt.date]) -> DataFrame:
    """Commission per case at each of several run dates, built in one plan.

    Each run date gets its own fact (its own month, ages and valid bands); the facts
    are unioned and totalled per (run date, case).  The run-date independent part of
    the plan (parsing and deduplication) is shared across the dates.
    """
    facts = [stages.commission_rows(src, cfg.with_as_of(d)).withColumn("as_of", F.lit(d))
             for d in dict.fromkeys(dates)]
    rows = facts[0]
    for f in facts[1:]:
        rows = rows.unionByName(f)
    return rows.groupBy("as_of", "case_id").agg(
        _rows().alias("fact_rows"), _money_sum("payed_capital_proporcional").alias("prorated"),
        _money_sum("valor_comissao").alias("commission"))


def case_balances(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per client case: invoices, billed, remaining and paid capital, oldest age."""
    aged = stages.aged_invoices(src, cfg)
    return aged.groupBy("case_id").agg(
        _rows().alias("invoices"),
        _null_sum("original_capital_total").alias("original_total"),
        _null_sum("actual_capital_total").alias("remaining_total"),
        _null_sum("valor_pago").alias("paid_total"),
        F.max("dpd_final").alias("max_dpd"))


def case_reconciliation(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per case: money received this month, paired, prorated and commissioned.

    The three inputs are unioned as sparse columns and summed per case in one
    aggregation.
    """
    payments = stages.month_payments(src, cfg)
    aged = stages.shared_aged_invoices(src, cfg)
    matched = stages.matched_payments(src, cfg, aged=aged, payments=payments)
    fact = stages.commission_rows(src, cfg, {"aged_invoices": aged, "matched_payments": matched})
    none = F.lit(None).cast(MONEY)
    parts = [
        payments.select("case_id", F.col("payed_capital").alias("received"), none.alias("matched"),
                        none.alias("prorated"), none.alias("commission")),
        matched.select("case_id", none.alias("received"), F.col("payed_capital").alias("matched"),
                       none.alias("prorated"), none.alias("commission")),
        fact.select("case_id", none.alias("received"), none.alias("matched"),
                    F.col("payed_capital_proporcional").alias("prorated"),
                    F.col("valor_comissao").alias("commission")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("case_id").agg(*[_money_sum(c).alias(c)
                                         for c in ("received", "matched", "prorated", "commission")])


def commission_by(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(_rows().alias("fact_rows"),
                                   _money_sum("valor_comissao").alias("commission"))


def commission_by_document_type(src: Sources, cfg: RunConfig) -> DataFrame:
    return commission_by(stages.commission_rows(src, cfg), ["documento_tipo"])


def commission_by_statute(src: Sources, cfg: RunConfig) -> DataFrame:
    return commission_by(stages.commission_rows(src, cfg), ["case_statute_id"])


def commission_by_import_file(src: Sources, cfg: RunConfig) -> DataFrame:
    """Commission per bank return file and recording user of the matched payments."""
    fact = stages.commission_rows(src, cfg).where(F.col("payment_id").isNotNull())
    return fact.groupBy("pay_insert_filename", "payment_insert_user").agg(
        _rows().alias("fact_rows"), _money_sum("payed_capital_proporcional").alias("paid"),
        _money_sum("valor_comissao").alias("commission"))


def daily_collections(payments: DataFrame) -> DataFrame:
    """Per payment day: payments, amount and distinct cases."""
    return payments.groupBy("payment_date").agg(
        _rows().alias("payments"), _money_sum("payed_capital").alias("amount"),
        F.countDistinct("case_id").alias("cases"))


def monthly_collections(src: Sources) -> DataFrame:
    """Per client and calendar month of the whole history: payments, amount, cases.

    Aggregated per (client, month, case) first and then per (client, month), so the
    distinct case count needs no row expansion and each level combines map-side.
    """
    cases = src.cases.select("case_id", "client_id")
    rows = src.payments.where(F.col("payment_date").isNotNull()).join(cases, "case_id")
    per_case = rows.groupBy("client_id", F.trunc("payment_date", "month").alias("month"), "case_id").agg(
        _rows().alias("_n"), F.sum("payed_capital").alias("_amount"))
    return per_case.groupBy("client_id", "month").agg(
        F.sum("_n").alias("payments"), _money_sum("_amount").alias("amount"), _rows().alias("cases"))


def top_commission_cases(src: Sources, cfg: RunConfig, k: int = 100) -> DataFrame:
    """The ``k`` cases with the largest commission; ties go to the smaller case id.

    ``limit`` after ``orderBy`` plans as a per-task top-k merged once, so only ``k``
    rows per task ever leave the executors; the positions are then numbered over those
    ``k`` rows alone.
    """
    per_case = (stages.commission_rows(src, cfg).groupBy("case_id")
                .agg(F.sum("valor_comissao").cast(MONEY).alias("commission"))
                .where(F.col("commission").isNotNull()))
    top = per_case.orderBy(F.col("commission").desc(), F.col("case_id").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(F.col("commission").desc(), F.col("case_id").asc()))
    return top.select(position.alias("position"), "case_id", "commission")


def debtor_exposure(src: Sources) -> DataFrame:
    """Open capital per debtor tax id across all cases and clients.

    Client and case counts come from the small case-to-tax-id table; invoice counts
    and open capital from invoices collapsed by invoice id (re-imported copies count
    once), so neither side needs a distinct-count expansion.
    """
    tax = tax_id_digits("persons_born_number")
    owners = (src.cases.select("case_id", "client_id", "debtor_id")
              .join(src.debtors, "debtor_id").join(src.persons, "persons_id")
              .select("case_id", "client_id", tax.alias("tax_id"))
              .where(F.col("tax_id").isNotNull() & (F.col("tax_id") != "")))
    people = owners.groupBy("tax_id").agg(F.countDistinct("client_id").alias("clients"),
                                          F.countDistinct("case_id").alias("cases"))
    invoices = (src.invoices.groupBy("invoice_id")
                .agg(F.first("case_id").alias("case_id"), F.first("actual_capital").alias("actual_capital")))
    owned = owners.select("case_id", "tax_id").distinct().join(invoices, "case_id").groupBy("tax_id").agg(
        _rows().alias("invoices"), F.sum("actual_capital").alias("_open"))
    return (people.join(owned, "tax_id", "left")
                  .select("tax_id", "clients", "cases",
                          F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                          F.coalesce("_open", F.lit(0)).cast(MONEY).alias("open_capital")))


def promise_follow_up(src: Sources, cfg: RunConfig) -> DataFrame:
    """The promise summary of each case beside its payments this month."""
    paid_now = stages.month_payments(src, cfg).groupBy("case_id").agg(
        _rows().alias("month_payments"), F.sum("payed_capital").alias("_paid"))
    summary = stages.promise_summary(src, cfg)
    return (summary.join(paid_now, "case_id", "left")
                   .withColumn("month_payments", F.coalesce("month_payments", F.lit(0)).cast("bigint"))
                   .withColumn("paid_in_month", F.coalesce("_paid", F.lit(0)).cast(MONEY)))


def payment_ranks(src: Sources, cfg: RunConfig) -> DataFrame:
    """The month's payments numbered per case by date, then id."""
    return number_within(stages.month_payments(src, cfg), ["case_id"], stages.payment_order(), "rn_pg",
                         bound=src.largest_case("payments"))


def paid_invoice_ranks(src: Sources, cfg: RunConfig, aged: DataFrame | None = None) -> DataFrame:
    """Paid invoices numbered per case by invoice number as text (nulls first), then id."""
    aged = aged if aged is not None else stages.aged_invoices(src, cfg)
    return number_within(stages.paid(aged), ["case_id"], stages.paid_invoice_order(), "rn_inv",
                         bound=src.largest_case("invoices"))


def unmatched_payments(src: Sources, cfg: RunConfig) -> DataFrame:
    """Payments numbered beyond their case's count of paid invoices."""
    aged = stages.aged_invoices(src, cfg)
    counts = stages.paid(aged).groupBy("case_id").agg(_rows().alias("_paid_invoices"))
    ranked = payment_ranks(src, cfg).join(counts, "case_id", "left")
    return ranked.where(F.col("rn_pg") > F.coalesce("_paid_invoices", F.lit(0)))


def unmatched_paid_invoices(src: Sources, cfg: RunConfig) -> DataFrame:
    """Paid invoices numbered beyond their case's count of payments this month."""
    aged = stages.aged_invoices(src, cfg)
    counts = stages.month_payments(src, cfg).groupBy("case_id").agg(_rows().alias("_payments"))
    ranked = paid_invoice_ranks(src, cfg, aged).join(counts, "case_id", "left")
    return ranked.where(F.col("rn_inv") > F.coalesce("_payments", F.lit(0)))


def dpd_rate_lookup(src: Sources, cfg: RunConfig) -> DataFrame:
    """Each aged invoice with every active band holding its days past due."""
    bands = stages.active_rate_bands(src, cfg)
    keys: list[str] = []
    if cfg.client_id is not None:
        bands = bands.drop("client_id")
    else:
        keys = ["client_id"]
    return range_join(stages.aged_invoices(src, cfg), bands, "dpd_final", "dpd_on_payment_day_from",
                      "dpd_on_payment_day_to", keys=keys)


def dpd_quantiles_by_band(src: Sources, cfg: RunConfig, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days past due per band.

    ``percentile_approx`` keeps a mergeable quantile sketch per band, so a band of any
    size is summarised without sorting it; its rank error is at most ``1/accuracy``.
    """
    aged = stages.aged_invoices(src, cfg)
    q = F.percentile_approx("dpd_final", [0.5, 0.9], accuracy)
    return (aged.groupBy("fase").agg(_rows().alias("invoices"), F.count("dpd_final").alias("known"),
                                     q.alias("_q"))
                .select("fase", "invoices", "known", F.col("_q")[0].alias("median_dpd"),
                        F.col("_q")[1].alias("p90_dpd")))


def approx_distinct(rows: DataFrame, keys: Sequence[str], value: Column, rsd: float,
                    exact_below: int) -> DataFrame:
    """``_distinct`` per group: a HyperLogLog estimate, made exact for small groups.

    Groups whose estimate is under ``exact_below`` are recounted exactly from their
    distinct ``(group, value)`` pairs, so small counts carry no sketch error; only those
    groups' pairs are shuffled.
    """
    keys = list(keys)
    valued = rows.select(*keys, value.alias("_v"))
    approx = valued.groupBy(*keys).agg(F.approx_count_distinct("_v", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < exact_below).select(*keys)
    exact = (valued.where(F.col("_v").isNotNull()).join(small, keys, "left_semi")
                   .distinct().groupBy(*keys).agg(_rows().alias("_exact")))
    return (approx.join(exact, keys, "left")
                  .select(*keys, F.coalesce("_exact", "_approx").cast("bigint").alias("_distinct")))


def approx_debtors_by_band(src: Sources, cfg: RunConfig) -> DataFrame:
    """Commissioned rows and the estimated number of distinct debtor tax ids per band."""
    rows = stages.commission_rows(src, cfg).where(F.col("valor_comissao").isNotNull())
    counts = rows.groupBy("fase").agg(_rows().alias("rows"))
    debtors = approx_distinct(rows, ["fase"], tax_id_digits("persons_born_number"), 0.01, 500)
    return (counts.join(debtors, "fase", "left")
                  .select("fase", "rows", F.coalesce("_distinct", F.lit(0)).alias("debtors")))


def approx_title_codes(src: Sources) -> DataFrame:
    """Invoice rows and the estimated number of distinct (case, title code) per client."""
    rows = src.invoices.select("case_id", title_code("description").alias("code")) \
        .join(src.cases.select("case_id", "client_id"), "case_id")
    pair = F.when(F.col("code") != "", F.xxhash64(F.col("case_id"), F.lower(F.col("code"))))
    return rows.groupBy("client_id").agg(_rows().alias("invoices"),
                                         F.approx_count_distinct(pair, 0.004).alias("title_codes"))


def debtor_rollup(src: Sources, cfg: RunConfig) -> DataFrame:
    """Invoices, open capital and distinct debtors at four levels, from everything to ageing bands.

    The finest groups are built once, each with a sketch of its debtors' tax ids.  Sketches of
    several groups merge into that of their union, so the levels above come from those few
    rows, and a debtor in several groups counts once.
    """
    aged = stages.aged_invoices(src, cfg.with_client(None))
    people = src.debtors.join(src.persons, "persons_id").select("debtor_id", tax_id_digits("persons_born_number").alias("tax_id"))
    owners = src.cases.join(people, "debtor_id", "left").select("case_id", "case_statute_id", F.when(F.col("tax_id") != "", F.col("tax_id")).alias("tax_id"))
    keys = ["client_id", "case_statute_id", "fase"]
    finest = splittable_join(aged.select("case_id", "client_id", "fase", "actual_capital_total"), owners, ["case_id"]).groupBy(*keys).agg(
        _rows().alias("invoices"), F.sum("actual_capital_total").alias("open_capital"), F.hll_sketch_agg("tax_id", SKETCH_BITS).alias("debtors"))
    levels = finest.withColumn("level", F.explode(F.array(*map(F.lit, range(len(keys) + 1)))))
    used = [F.when(F.col("level") > place, F.col(key)).alias(key) for place, key in enumerate(keys)]
    return levels.groupBy("level", *used).agg(F.sum("invoices").alias("invoices"), _money_sum("open_capital").alias("open_capital"),
                                              F.hll_sketch_estimate(F.hll_union_agg("debtors")).alias("debtors"))
