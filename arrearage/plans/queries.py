"""One function per published query, each taking ``(spark, source_folder)``.

The source folder holds one Parquet file per source (``cases.parquet``, ...).  Every
function reads the sources lazily, builds the query's plan and returns it with the
published columns and types; nothing is collected.  Jobs with side effects (stored
tables, report outputs, streams) keep them under the session's shared storage root.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.config import DEFAULT_AS_OF, DEFAULT_CLIENT_ID, DEFAULT_MONTH_ENDS, RunConfig
from arrearage.functions import (ageing_band, document_type, labelled_field, payment_status,
                                 title_code, written_dpd)
from arrearage.functions.dates import age_days
from arrearage.plans import adjustments, analytics, audits, jobs, promises, settlement, stages
from arrearage.schemas import SOURCE_NAMES, conform, output
from arrearage.sources.storage import file_version, generation, is_folder, job_folder, read_stored, stored_files
from arrearage.sources.tables import load_counts, read_source, read_sources, source_path
from arrearage import streaming


def _cfg(client_id: int | None, as_of: dt.date) -> RunConfig:
    return RunConfig(client_id=client_id, as_of=as_of)


# --- sources -------------------------------------------------------------------------

def load_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows read from each of the eight sources, cast to their declared schemas."""
    return conform(load_counts(read_sources(spark, sf_dir)), "table_name string, row_count bigint")


# --- column operators over whole tables --------------------------------------------------

def title_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = read_source(spark, sf_dir, "invoices")
    return inv.select("invoice_id", title_code("description").alias("codigo_titulo"))


def description_date_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = read_source(spark, sf_dir, "invoices")
    return inv.select("invoice_id", labelled_field("description", "Competencia:").alias("competencia_raw"),
                      labelled_field("description", "Vencimento:").alias("vencimento_raw"))


def description_dpd(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = read_source(spark, sf_dir, "invoices")
    return inv.select("invoice_id", written_dpd("description").alias("dpd_invoice"))


def case_live_dpd(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.case_live_dpd(read_sources(spark, sf_dir), RunConfig()),
                   "case_id bigint, case_attribute_value string, live_dpd int")


def due_date_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = audits.due_date_repair(read_source(spark, sf_dir, "invoices"))
    return conform(rows, "invoice_id bigint, competencia date, vencimento_original date, data_vencimento date")


def tax_id_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    persons = read_source(spark, sf_dir, "persons")
    return persons.select("persons_id", "persons_born_number",
                          document_type("persons_born_number").alias("documento_tipo"))


def invoice_payment_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    inv = read_source(spark, sf_dir, "invoices")
    return inv.select("invoice_id", (F.col("original_capital") - F.col("actual_capital")).alias("paid"),
                      payment_status("actual_capital", "original_capital").alias("status_pagamento"))


def ageing_bands(spark: SparkSession, sf_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = audits.due_date_repair(read_source(spark, sf_dir, "invoices"))
    days = age_days("data_vencimento", as_of)
    return rows.select("invoice_id", "data_vencimento", days.alias("age_days"),
                       ageing_band(days).alias("fase"))


# --- the commission stages -------------------------------------------------------------

def client_cases(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.client_cases(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "client_cases")


def parsed_invoices(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.parsed_invoices(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "parsed_invoices")


def dated_invoices(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.dated_invoices(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "dated_invoices")


def deduped_invoices(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.deduped_invoices(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "deduped_invoices")


def aged_invoices(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(stages.aged_invoices(read_sources(spark, sf_dir), _cfg(client_id, as_of)), "aged_invoices")


def case_debtors(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.case_debtors(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "case_debtors")


def promise_summary(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    return output(stages.promise_summary(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                  "promise_summary")


def active_rate_bands(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(stages.active_rate_bands(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "active_rate_bands")


def month_payments(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(stages.month_payments(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "month_payments")


def daily_paid_total(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    aged = stages.aged_invoices(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return output(stages.daily_paid_total(aged), "daily_paid_total")


def matched_payments(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(stages.matched_payments(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "matched_payments")


def commission_fact(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(stages.commission_rows(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "commission_fact")


def payment_ranks(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(analytics.payment_ranks(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "payment_ranks")


def paid_invoice_ranks(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return output(analytics.paid_invoice_ranks(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                  "paid_invoice_ranks")


def dpd_rate_lookup(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                    as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.dpd_rate_lookup(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "invoice_id bigint, dpd_final int, dpd_on_payment_day_from int, "
                         "dpd_on_payment_day_to int, commission_rate decimal(9,4)")


# --- reports ----------------------------------------------------------------------------


def paid_by_band(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                 as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.paid_by_band(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "fase string, invoices bigint, paid_total decimal(18,2)")


def portfolio_ageing(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.portfolio_ageing(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "fase string, status_pagamento string, invoices bigint, original_total decimal(18,2), "
                         "remaining_total decimal(18,2), paid_total decimal(18,2)")


def ageing_trend(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                 dates: Sequence[dt.date] = DEFAULT_MONTH_ENDS) -> DataFrame:
    rows = analytics.ageing_trend(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF), dates)
    return conform(rows, "as_of date, fase string, invoices bigint, paid_total decimal(18,2)")


def case_commission_history(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                            dates: Sequence[dt.date] = DEFAULT_MONTH_ENDS) -> DataFrame:
    """Per case and run date: fact rows, prorated payments and commission."""
    rows = analytics.case_commission_history(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF), dates)
    return conform(rows, "as_of date, case_id bigint, fact_rows bigint, prorated decimal(18,2), "
                         "commission decimal(18,2)")


def case_balances(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                  as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.case_balances(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "case_id bigint, invoices bigint, original_total decimal(18,2), "
                         "remaining_total decimal(18,2), paid_total decimal(18,2), max_dpd int")


def case_reconciliation(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.case_reconciliation(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "case_id bigint, received decimal(18,2), matched decimal(18,2), "
                         "prorated decimal(18,2), commission decimal(18,2)")


def commission_by_document_type(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                                as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.commission_by_document_type(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "documento_tipo string, fact_rows bigint, commission decimal(18,2)")


def commission_by_statute(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.commission_by_statute(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "case_statute_id int, fact_rows bigint, commission decimal(18,2)")


def commission_by_import_file(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                              as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.commission_by_import_file(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "pay_insert_filename string, payment_insert_user string, fact_rows bigint, "
                         "paid decimal(18,2), commission decimal(18,2)")


def daily_collections(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    payments = stages.month_payments(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(analytics.daily_collections(payments),
                   "payment_date date, payments bigint, amount decimal(18,2), cases bigint")


def monthly_collections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(analytics.monthly_collections(read_sources(spark, sf_dir)),
                   "client_id int, month date, payments bigint, amount decimal(18,2), cases bigint")


def top_commission_cases(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                         as_of: dt.date = DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    rows = analytics.top_commission_cases(read_sources(spark, sf_dir), _cfg(client_id, as_of), k)
    return conform(rows, "position int, case_id bigint, commission decimal(18,2)")


def debtor_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(analytics.debtor_exposure(read_sources(spark, sf_dir)),
                   "tax_id string, clients bigint, cases bigint, invoices bigint, open_capital decimal(18,2)")


def promise_follow_up(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.promise_follow_up(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "case_id bigint, promise_date date, promise_capital decimal(18,2), contact_date date, "
                         "month_payments bigint, paid_in_month decimal(18,2)")


def unmatched_payments(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.unmatched_payments(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), "
                         "rn_pg int")


def unmatched_paid_invoices(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.unmatched_paid_invoices(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "invoice_id bigint, case_id bigint, invoice_number string, update_date date, "
                         "valor_pago_invoice decimal(18,2), rn_inv int")


def dpd_quantiles_by_band(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.dpd_quantiles_by_band(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "fase string, invoices bigint, known bigint, median_dpd int, p90_dpd int")


def approx_debtors_by_band(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = analytics.approx_debtors_by_band(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "fase string, rows bigint, debtors bigint")


def approx_title_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(analytics.approx_title_codes(read_sources(spark, sf_dir)),
                   "client_id int, invoices bigint, title_codes bigint")


# --- money followed to its debts, and promises --------------------------------------------

def first_in_first_out_settlement(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    """Which payment covers how much of which invoice, oldest debt first."""
    return conform(settlement.settle(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                   "case_id bigint, payment_id bigint, payment_date date, invoice_id bigint, covered decimal(18,2)")


def settled_commission(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per case, the month's commission by settled debts and by pairing in order."""
    return conform(settlement.settled_commission(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                   "case_id bigint, settled decimal(18,2), settled_commission decimal(18,2), "
                   "paired_commission decimal(18,2), difference decimal(18,2)")


def recovery_by_due_month(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    """How much of each month's debt has come in, by months since it was due."""
    return conform(settlement.recovery_by_due_month(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                   "due_month date, months_after int, billed decimal(18,2), recovered decimal(18,2), "
                   "recovered_to_date decimal(18,2), recovery_rate double")


def late_payment_adjustments(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                             dates: Sequence[dt.date] = DEFAULT_MONTH_ENDS) -> DataFrame:
    """Per closed month and case, the commission before and after payments recorded late."""
    rows = adjustments.late_payment_adjustments(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF), dates)
    return conform(rows, "as_of date, case_id bigint, late_payments bigint, closed_commission decimal(18,2), "
                         "current_commission decimal(18,2), adjustment decimal(18,2)")


def payment_day_commission(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each paired payment's commission at the invoice's age on the run day and on the payment day."""
    return conform(adjustments.payment_day_commission(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                   "invoice_id bigint, payment_id bigint, payment_date date, payed_capital_proporcional decimal(18,2), "
                   "run_day_dpd int, payment_day_dpd int, run_day_commission decimal(18,2), "
                   "payment_day_commission decimal(18,2), difference decimal(18,2)")


def promise_before_payment(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    """Each payment with the promise that was current then, and how late the money came."""
    return conform(promises.promise_before_payment(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                   "case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), contact_date date, "
                   "promise_date date, promise_capital decimal(18,2), days_late int")


def case_histories_matching(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cases that promised, failed to pay, then promised again."""
    return conform(promises.case_histories(read_sources(spark, sf_dir), _cfg(client_id, as_of)),
                   "case_id bigint, renewed_promises bigint, first_broken date, last_contact date")


def open_promises_per_day(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    """How many promises were open on each day, and how much money they promised."""
    return conform(promises.open_promises_per_day(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF)),
                   "day date, open_promises bigint, open_capital decimal(18,2)")


def payment_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unbroken runs of paying months per case."""
    return conform(promises.payment_streaks(read_sources(spark, sf_dir)),
                   "case_id bigint, first_month date, last_month date, months int, amount decimal(18,2)")


def debtor_rollup(spark: SparkSession, sf_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open capital and distinct debtors in total, per client, per case status and per ageing band."""
    return conform(analytics.debtor_rollup(read_sources(spark, sf_dir), _cfg(None, as_of)),
                   "level int, client_id int, case_statute_id int, fase string, invoices bigint, "
                   "open_capital decimal(18,2), debtors bigint")


# --- audits and checks ---------------------------------------------------------------------

def dedup_losers(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    rows = audits.dedup_losers(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF))
    return conform(rows, "case_id bigint, codigo_titulo string, invoice_id bigint, dpd_invoice int, "
                         "kept_invoice_id bigint")


def date_repair_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.date_repair_audit(read_sources(spark, sf_dir)),
                   "repair string, rows bigint, changed bigint")


def description_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.description_parse_audit(read_sources(spark, sf_dir)),
                   "client_id int, invoices bigint, with_code bigint, with_competence bigint, "
                   "with_due bigint, with_repaired bigint, with_dpd bigint")


def capital_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.capital_anomalies(read_sources(spark, sf_dir)),
                   "invoice_id bigint, case_id bigint, original_capital decimal(18,2), "
                   "actual_capital decimal(18,2), anomaly string")


def attribute_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.attribute_conflicts(read_sources(spark, sf_dir), RunConfig()),
                   "case_id bigint, attribute_rows bigint, distinct_values bigint")


def broken_debtor_links(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    rows = audits.broken_debtor_links(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF))
    return conform(rows, "case_id bigint, debtor_id bigint, reason string")


def rate_band_conflicts(spark: SparkSession, sf_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = audits.rate_band_conflicts(read_sources(spark, sf_dir), _cfg(None, as_of))
    return conform(rows, "client_id int, from_1 int, to_1 int, rate_1 decimal(9,4), from_2 int, to_2 int, "
                         "rate_2 decimal(9,4)")


def repeated_payment_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.repeated_payment_ids(read_sources(spark, sf_dir)),
                   "payment_id bigint, copies bigint, identical boolean")


def orphan_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.orphan_payments(read_sources(spark, sf_dir)),
                   "case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), "
                   "payment_insert_date date")


def promise_client_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conform(audits.promise_client_mismatch(read_sources(spark, sf_dir)),
                   "case_id bigint, client_id int, case_client_id int, promise_date date, "
                   "promise_capital decimal(18,2), contact_date date")


def clients_without_rates(spark: SparkSession, sf_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return conform(audits.clients_without_rates(read_sources(spark, sf_dir), _cfg(None, as_of)),
                   "client_id int, cases bigint")


def band_rate_mismatches(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    rows = audits.band_rate_mismatches(read_sources(spark, sf_dir), _cfg(client_id, as_of))
    return conform(rows, "invoice_id bigint, fase string, dpd_final int, label_pct int, "
                         "commission_rate decimal(9,4), valor_comissao decimal(18,2)")


def missed_late_payments(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID) -> DataFrame:
    rows = audits.missed_late_payments(read_sources(spark, sf_dir), _cfg(client_id, DEFAULT_AS_OF))
    return conform(rows, "case_id bigint, payment_id bigint, payment_date date, payment_insert_date date, "
                         "payed_capital decimal(18,2), lag_days int")


def invoice_quarantine(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Split incoming invoice rows into a validated and a quarantine table.

    One job writes every row, partitioned by outcome, under ``out`` (by default a
    folder under the storage root); the quarantined rows with their reasons are
    returned from the stored table.
    """
    src = read_sources(spark, sf_dir)
    out = out or job_folder(spark, "invoice_quarantine", sf_dir)
    classified = audits.classify_invoices(src).withColumn(
        "outcome", F.when(F.col("reasons") == "", "validated").otherwise("quarantine"))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(out)
    columns = "invoice_id bigint, case_id bigint, reasons string"
    return conform(read_stored(spark, out, f"{columns}, outcome string").where("outcome = 'quarantine'"), columns)


# --- whole runs ----------------------------------------------------------------------------

def _build_folder(spark: SparkSession, sf_dir: str, client_id: int, as_of: dt.date) -> str:
    """The build's folder, another one whenever a source has changed."""
    versions = [file_version(spark, source_path(sf_dir, name)) for name in SOURCE_NAMES]
    return job_folder(spark, "commission_build", sf_dir, client_id, as_of, versions)


def commission_build(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                     as_of: dt.date = DEFAULT_AS_OF, folder: str | None = None) -> DataFrame:
    src = read_sources(spark, sf_dir)
    folder = folder or _build_folder(spark, sf_dir, client_id, as_of)
    return conform(jobs.commission_build(spark, src, _cfg(client_id, as_of), folder),
                   "model string, row_count bigint")


def commission_export(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                      as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    src = read_sources(spark, sf_dir)
    build = _build_folder(spark, sf_dir, client_id, as_of)
    out = out or job_folder(spark, "commission_export", sf_dir, client_id, as_of)
    return output(jobs.commission_export(spark, src, _cfg(client_id, as_of), build, out), "run_totals")


def month_backfill(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                   dates: Sequence[dt.date] = DEFAULT_MONTH_ENDS, out: str | None = None) -> DataFrame:
    src = read_sources(spark, sf_dir)
    out = out or job_folder(spark, "month_backfill", sf_dir, client_id)
    rows = jobs.month_backfill(spark, src, _cfg(client_id, DEFAULT_AS_OF), dates, out)
    return conform(rows, "as_of date, month string, fact_rows bigint, total_commission decimal(18,2)")


def all_clients_commission(spark: SparkSession, sf_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return conform(jobs.all_clients_commission(read_sources(spark, sf_dir), _cfg(None, as_of)),
                   "client_id int, fact_rows bigint, total_commission decimal(18,2)")


# --- streams -------------------------------------------------------------------------------

def _landing(spark: SparkSession, sf_dir: str, name: str) -> tuple[str, str]:
    """Where a source's files arrive, and their names: a table is a folder of files or one file."""
    path = source_path(sf_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (sf_dir, f"{name}.parquet")


def _stream_folder(spark: SparkSession, out: str, *landings: tuple[str, str]) -> str:
    """Where a stream keeps its table: another place once a source was written anew."""
    return generation(spark, out, {f"{folder} {f}" for folder, names in landings for f in stored_files(spark, folder, names)})


def month_payments_stream(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                          as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    cases, payments = read_source(spark, sf_dir, "cases"), _landing(spark, sf_dir, "payments")
    out = _stream_folder(spark, out or job_folder(spark, "month_payments_stream", sf_dir, client_id, as_of), payments)
    rows = streaming.month_payments_stream(spark, cases, payments[0], out, _cfg(client_id, as_of), payments[1])
    return output(rows, "month_payments")


def daily_collections_stream(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                             as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    cases, payments = read_source(spark, sf_dir, "cases"), _landing(spark, sf_dir, "payments")
    out = _stream_folder(spark, out or job_folder(spark, "daily_collections_stream", sf_dir, client_id, as_of), payments)
    rows = streaming.daily_collections_stream(spark, cases, payments[0], out, _cfg(client_id, as_of), payments[1])
    return conform(rows, "payment_date date, payments bigint, amount decimal(18,2), cases bigint")


def _promise_answers(spark: SparkSession, sf_dir: str, client_id: int, out: str | None) -> DataFrame:
    promises, payments = _landing(spark, sf_dir, "promises"), _landing(spark, sf_dir, "payments")
    out = _stream_folder(spark, out or job_folder(spark, "promise_answers", sf_dir, client_id), promises, payments)
    return streaming.promise_answers(spark, promises, payments, out, _cfg(client_id, DEFAULT_AS_OF))


def broken_promise_alerts(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID,
                          as_of: dt.date = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Promises whose day has passed without a payment, kept current by streams."""
    rows = _promise_answers(spark, sf_dir, client_id, out).where(F.col("payment_id").isNull() & (F.col("promise_date") < F.lit(as_of)))
    return conform(rows, "case_id bigint, contact_date date, promise_date date, promise_capital decimal(18,2)")


def promise_payment_stream(spark: SparkSession, sf_dir: str, client_id: int = DEFAULT_CLIENT_ID, out: str | None = None) -> DataFrame:
    """Promises that a payment has answered, with the first that did, kept current by streams."""
    rows = _promise_answers(spark, sf_dir, client_id, out).where("payment_id IS NOT NULL")
    return conform(rows, "case_id bigint, contact_date date, promise_date date, promise_capital decimal(18,2), "
                         "payment_id bigint, payment_date date, payed_capital decimal(18,2)")


def invoice_parse_stream(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    invoices = _landing(spark, sf_dir, "invoices")
    out = _stream_folder(spark, out or job_folder(spark, "invoice_parse_stream", sf_dir), invoices)
    rows = streaming.invoice_parse_stream(spark, invoices[0], out, invoices[1])
    return conform(rows, "invoice_id bigint, codigo_titulo string, competencia_raw string, "
                         "vencimento_raw string, data_vencimento date, dpd_invoice int")
