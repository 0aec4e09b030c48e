"""The stages of the monthly commission job, as lazy DataFrame functions.

Each stage takes the sources and a ``RunConfig`` and returns a frame; chaining them
builds one logical plan that Catalyst optimises as a whole.  Internal frames keep a
``client_id`` column so that the same code runs one client or every client at once
(``RunConfig.client_id = None``); the published projections drop it.

Order matters for the money: deduplication precedes the paid filter, and ranks and
day totals are taken over every paid invoice before the month filter and the band
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.functions import (ageing_band, commission, document_type, in_month, labelled_field,
                                 parse_dmy, payment_status, prorate, repair_due_date, safe_int,
                                 title_code, written_dpd)
from arrearage.functions.dates import age_days, days_past_due, to_day
from arrearage.operators import (attach_attribute, dedup_with_passthrough, is_short, positional_match,
                                 range_join, splittable_join)
from arrearage.operators.numbering import fits_one_task
from arrearage.schemas import MONEY
from arrearage.sources.storage import storage_root
from arrearage.sources.tables import Sources

PAYMENT_COLUMNS = ["case_id", "payment_id", "payment_date", "payed_capital", "payment_insert_date",
                   "payment_insert_time", "pay_insert_filename", "payment_insert_user"]

INVOICE_GROUP = ["case_id", "ref_number", "client_ref_number", "invoice_id", "invoice_number"]


def client_cases(src: Sources, cfg: RunConfig) -> DataFrame:
    """The client's cases, whatever their status, with their working columns."""
    cases = src.cases
    if cfg.client_id is not None:
        cases = cases.where(F.col("client_id") == cfg.client_id)
    return cases.select("case_id", "ref_number", "client_ref_number", "case_statute_id",
                        "debtor_id", "client_id")


def described_invoices(invoices: DataFrame, cfg: RunConfig) -> DataFrame:
    """Invoice rows with the description's fields extracted and the text dropped.

    Parsing happens before any join, so the description - the widest column - is
    never shuffled.
    """
    text = F.col("description")
    return invoices.select(
        "invoice_id", "case_id", "invoice_number",
        to_day("update_date").alias("update_date"),
        F.col("original_capital").alias("invoice_original_capital"),
        F.col("actual_capital").alias("invoice_actual_capital"),
        title_code(text, cfg.title_code_labels).alias("codigo_titulo"),
        labelled_field(text, "Competencia:").alias("competencia_raw"),
        labelled_field(text, "Vencimento:").alias("vencimento_raw"),
        written_dpd(text).alias("dpd_invoice"),
    )


def with_client(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``df`` with a ``client_id`` column, added from the config when a stored stage lacks it."""
    if "client_id" in df.columns:
        return df
    return df.withColumn("client_id", F.lit(cfg.client_id).cast("int"))


def parsed_invoices(src: Sources, cfg: RunConfig, cases: DataFrame | None = None) -> DataFrame:
    """Client invoices with parsed description fields and the case's live DPD.

    A case with k live-DPD attributes yields k rows per invoice.  One client's case ids come
    first, so that other clients' invoices are dropped before parsing where these ids are
    few enough to broadcast.
    """
    cases = with_client(cases if cases is not None else client_cases(src, cfg), cfg)
    cases = cases.select("case_id", "ref_number", "client_ref_number", "client_id")
    invoices = src.invoices
    if cfg.client_id is not None and is_short(cases.select("case_id")):
        invoices = invoices.join(F.broadcast(cases.select("case_id")), "case_id", "left_semi")
    # The attribute goes onto the case table first, so the invoices - where one case
    # may hold a large share of the rows - pass through a single join.
    case_rows = attach_attribute(cases, src.case_attributes, "case_id", "case_attribute_type_id",
                                 cfg.live_dpd_attribute, "case_attribute_value", "live_dpd", safe_int)
    return splittable_join(described_invoices(invoices, cfg), case_rows, ["case_id"], "inner")


def with_dates(parsed: DataFrame) -> DataFrame:
    """Competence date, due date as written and repaired due date; the texts dropped."""
    c, v = F.col("competencia_raw"), F.col("vencimento_raw")
    return (parsed.withColumn("competencia_description", parse_dmy(c))
                  .withColumn("vencimento_original", parse_dmy(v))
                  .withColumn("vencimento_description", repair_due_date(v, c))
                  .drop("competencia_raw", "vencimento_raw"))


def dated_invoices(src: Sources, cfg: RunConfig) -> DataFrame:
    return with_dates(parsed_invoices(src, cfg))


# Deduplication of re-issued titles: per case and title code (letter case ignored),
# keep the highest written DPD (nulls last), then the lowest invoice id, then the
# highest live DPD (nulls last).  Rows still tied are identical.
def dedup_keys() -> list[Column]:
    return [F.col("case_id"), F.lower(F.col("codigo_titulo"))]


def dedup_order() -> list[Column]:
    return [F.col("dpd_invoice").desc_nulls_last(), F.col("invoice_id").asc(),
            F.col("live_dpd").desc_nulls_last()]


# The same order as (column, descending, nulls last), for the aggregation form.
DEDUP_ORDER = (("dpd_invoice", True, True), ("invoice_id", False, True), ("live_dpd", True, True))


def has_title_code() -> Column:
    code = F.col("codigo_titulo")
    return code.isNotNull() & (code != "")


def dedup_titles(dated: DataFrame) -> DataFrame:
    return dedup_with_passthrough(dated, dedup_keys(), has_title_code(), DEDUP_ORDER, "rn_titulo")


def deduped_invoices(src: Sources, cfg: RunConfig) -> DataFrame:
    return dedup_titles(dated_invoices(src, cfg))


def invoice_totals(deduped: DataFrame) -> DataFrame:
    """One row per invoice: capital sums, latest dates and DPDs, joined title codes.

    Independent of the run date, so several run dates can share it.
    """
    codes = F.collect_list("codigo_titulo")
    return deduped.groupBy(*INVOICE_GROUP, "client_id").agg(
        F.sum("invoice_actual_capital").cast(MONEY).alias("actual_capital_total"),
        F.sum("invoice_original_capital").cast(MONEY).alias("original_capital_total"),
        F.sum(F.col("invoice_original_capital") - F.col("invoice_actual_capital")).cast(MONEY)
         .alias("valor_pago"),
        F.max("live_dpd").alias("live_dpd"),
        F.max("dpd_invoice").alias("dpd_invoice"),
        F.max("competencia_description").alias("competencia"),
        F.max("vencimento_original").alias("vencimento_original"),
        F.max("vencimento_description").alias("data_vencimento"),
        F.max("update_date").alias("update_date"),
        F.when(F.size(codes) > 0, F.array_join(F.array_sort(codes), ",")).alias("codigo_titulo"),
    )


def age(totals: DataFrame, cfg: RunConfig) -> DataFrame:
    """Status, best days past due and ageing band as of the run date."""
    days = age_days("data_vencimento", cfg.as_of)
    return (totals
            .withColumns({
                "valor_pago_invoice": F.col("valor_pago"),
                "status_pagamento": payment_status("actual_capital_total", "original_capital_total"),
                "dpd_final": days_past_due("data_vencimento", "dpd_invoice", "live_dpd", cfg.as_of),
                "_age_days": days})
            .withColumn("fase", ageing_band("_age_days", cfg.ageing_bands))
            .drop("_age_days"))


def aged_invoices(src: Sources, cfg: RunConfig) -> DataFrame:
    return age(invoice_totals(deduped_invoices(src, cfg)), cfg)


def shared_aged_invoices(src: Sources, cfg: RunConfig) -> DataFrame:
    """The aged invoices for a run that numbers them and then joins them again.

    Where a case is too large to be numbered in one task, numbering runs at once.  They are
    then stored first, so that the descriptions are read and parsed a single time.
    """
    aged = aged_invoices(src, cfg)
    if fits_one_task(src.largest_case("invoices")):
        return aged
    storage_root(aged.sparkSession)
    return aged.checkpoint()


def case_debtors(src: Sources, cfg: RunConfig, cases: DataFrame | None = None) -> DataFrame:
    """Cases with their debtor's tax id; a broken case-debtor-person link drops the case."""
    cases = with_client(cases if cases is not None else client_cases(src, cfg), cfg)
    return (cases
            .join(src.debtors, "debtor_id")
            .join(src.persons, "persons_id")
            .select("case_id", "case_statute_id", "persons_born_number",
                    document_type("persons_born_number").alias("documento_tipo"), "client_id"))


def promise_summary(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per case, independent maxima of promise date, promised amount and contact date.

    Only promises naming the client count; a null client never matches.
    """
    promises = src.promises
    if cfg.client_id is not None:
        promises = promises.where(F.col("client_id") == cfg.client_id)
    else:
        promises = promises.where(F.col("client_id").isNotNull())
    return promises.groupBy("case_id", "client_id").agg(
        F.max("promise_date").alias("promise_date"),
        F.max("promise_capital").alias("promise_capital"),
        F.max("contact_date").alias("contact_date"))


def active_rate_bands(src: Sources, cfg: RunConfig) -> DataFrame:
    """The client's rate bands valid on the run date, both ends inclusive; null ends exclude."""
    bands = src.rate_bands
    if cfg.client_id is not None:
        bands = bands.where(F.col("client_id") == cfg.client_id)
    on = F.lit(cfg.as_of)
    return (bands.where((F.col("date_from") <= on) & (F.col("date_to") >= on))
                 .select("dpd_on_payment_day_from", "dpd_on_payment_day_to", "commission_rate",
                         "client_id"))


def month_payments(src: Sources, cfg: RunConfig, cases: DataFrame | None = None) -> DataFrame:
    """Payments on the client's cases dated in the run's calendar month."""
    payments = src.payments.where(in_month("payment_date", cfg.as_of))
    cases = (cases if cases is not None else client_cases(src, cfg)).select("case_id")
    return payments.join(cases, "case_id", "left_semi").select(*PAYMENT_COLUMNS)


def paid(aged: DataFrame) -> DataFrame:
    """Invoices with a positive paid amount, whenever they were paid."""
    return aged.where(F.col("valor_pago_invoice") > 0)


def reportable(rows: DataFrame, as_of) -> DataFrame:
    """Paid invoices updated in the run month, or paired with a payment of the month."""
    return rows.where((F.col("valor_pago") > 0)
                      & (in_month("update_date", as_of) | F.col("payment_id").isNotNull()))


def daily_paid_total(aged: DataFrame) -> DataFrame:
    """Per case and update day, the paid amount of paid invoices: the split denominator."""
    return (paid(aged).groupBy("case_id", F.col("update_date").alias("update_dia"))
                      .agg(F.sum("valor_pago_invoice").cast(MONEY).alias("valor_pago_total_dia")))


# Positional match orders: payments by date then id; paid invoices by invoice number
# as text (nulls first) then id.  Rows equal on these are identical copies.
def payment_order() -> list[Column]:
    return [F.col("payment_date").asc(), F.col("payment_id").asc()]


def paid_invoice_order() -> list[Column]:
    return [F.col("invoice_number").asc_nulls_first(), F.col("invoice_id").asc()]


def matched_payments(src: Sources, cfg: RunConfig, aged: DataFrame | None = None,
                     payments: DataFrame | None = None) -> DataFrame:
    """The n-th payment of the month paired with the n-th paid invoice of its case.

    Only cases with a payment this month can pair, so paid invoices of other cases are
    dropped (a semi join) before numbering.  Group sizes are bounded by the raw tables'
    rows per case, which keeps the size check to a one-column scan.
    """
    aged = aged if aged is not None else aged_invoices(src, cfg)
    payments = payments if payments is not None else month_payments(src, cfg)
    # An inner join with the distinct cases (not a semi join, which the optimiser would
    # push below the invoice aggregation) keeps the aged plan identical to its other
    # uses, so its shuffle is computed once and reused.
    invoices = (paid(aged).join(payments.select("case_id").distinct(), "case_id")
                          .select("invoice_id", "case_id", "invoice_number"))
    pairs = positional_match(payments, invoices, "case_id", payment_order(), paid_invoice_order(),
                             "rn_pg", "rn_inv",
                             left_bound=src.largest_case("payments"),
                             right_bound=src.largest_case("invoices"))
    return pairs.select("invoice_id", *PAYMENT_COLUMNS)


def commission_rows(src: Sources, cfg: RunConfig, parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """The commission fact with ``client_id`` kept, for one client or all of them.

    ``parts`` may supply already built (for example stored) stages by name:
    ``aged_invoices``, ``matched_payments``, ``promise_summary``, ``case_debtors``,
    ``daily_paid_total`` and ``active_rate_bands``; missing ones are built here.

    The reportable filter (paid, and updated this month or matched) is applied right
    after the payment join, before the per-case lookups, so those joins see only the
    month's rows.
    """
    parts = dict(parts or {})

    def part(name, build):
        return parts[name] if parts.get(name) is not None else build()

    aged = with_client(part("aged_invoices", lambda: shared_aged_invoices(src, cfg)), cfg)
    matched = part("matched_payments", lambda: matched_payments(src, cfg, aged=aged))
    promises = part("promise_summary", lambda: promise_summary(src, cfg))
    debtors = part("case_debtors", lambda: case_debtors(src, cfg))
    daily = part("daily_paid_total", lambda: daily_paid_total(aged))
    bands = part("active_rate_bands", lambda: active_rate_bands(src, cfg))
    one_client = cfg.client_id is not None

    matched = matched.select(
        "invoice_id", "payment_id", "payment_date",
        F.col("payed_capital").alias("payed_capital_original"),
        "payment_insert_date", "payment_insert_time", "pay_insert_filename", "payment_insert_user")
    fact = reportable(aged.where(F.col("valor_pago") > 0).join(matched, "invoice_id", "left"), cfg.as_of)
    # Promises and debtors meet on the case table, so that the fact, where one case may hold
    # many rows, is joined once for both.
    case_keys = ["case_id"] if one_client else ["case_id", "client_id"]
    per_case = (client_cases(src, cfg).select(*case_keys).distinct()
                .join(promises.select(*case_keys, "promise_date", "promise_capital", "contact_date"),
                      case_keys, "left")
                .join(debtors.select("case_id", "case_statute_id", "persons_born_number", "documento_tipo"),
                      "case_id", "left"))
    fact = splittable_join(fact, per_case, case_keys)
    daily = daily.select("case_id", F.col("update_dia").alias("update_date"), "valor_pago_total_dia")
    fact = splittable_join(fact, daily, ["case_id", "update_date"])
    band_cols = ["dpd_on_payment_day_from", "dpd_on_payment_day_to", "commission_rate"]
    bands = bands.select(*band_cols) if one_client else bands.select("client_id", *band_cols)
    fact = range_join(fact, bands, "dpd_final", "dpd_on_payment_day_from", "dpd_on_payment_day_to",
                      keys=[] if one_client else ["client_id"])
    prorated = prorate("payed_capital_original", "valor_pago_invoice", "valor_pago_total_dia")
    return (fact.withColumn("payed_capital_proporcional", prorated)
                .withColumn("valor_comissao", commission("payed_capital_proporcional",
                                                         "commission_rate"))
                .withColumn("data_carga", F.lit(cfg.as_of)))
