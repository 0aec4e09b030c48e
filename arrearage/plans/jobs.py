"""Whole runs: the stored monthly build, the export, backfills and all-client runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.plans import reports, stages
from arrearage.schemas import MONEY, OUTPUTS, output, struct_of
from arrearage.sources.storage import exists, materialize, read_stored
from arrearage.sources.tables import Sources

BUILD_STAGES = (
    "client_cases", "parsed_invoices", "dated_invoices", "deduped_invoices", "aged_invoices",
    "case_debtors", "promise_summary", "active_rate_bands", "month_payments", "daily_paid_total",
    "matched_payments", "commission_fact",
)


def commission_build(spark: SparkSession, src: Sources, cfg: RunConfig, folder: str) -> DataFrame:
    """Rebuild every stage for one client and run date, storing each as a table.

    Each stage is written in full (replacing the previous table) and the next stage
    reads the stored copy, so lineage is cut at every stage, a lost executor costs one
    stage at most, and a rerun after a stop overwrites rather than appends.  Returns
    ``(model, row_count)`` per stored stage.
    """
    if cfg.client_id is None:
        raise ValueError("the stored build runs one client")
    stored: dict[str, DataFrame] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        stored[name] = materialize(output(df, name), f"{folder}/{name}")
        return stages.with_client(stored[name], cfg)

    cases = keep("client_cases", stages.client_cases(src, cfg))
    parsed = keep("parsed_invoices", stages.parsed_invoices(src, cfg, cases=cases))
    dated = keep("dated_invoices", stages.with_dates(parsed))
    deduped = keep("deduped_invoices", stages.dedup_titles(dated.drop("rn_titulo")))
    aged = keep("aged_invoices", stages.age(stages.invoice_totals(deduped.drop("rn_titulo")), cfg))
    debtors = keep("case_debtors", stages.case_debtors(src, cfg, cases=cases))
    promises = keep("promise_summary", stages.promise_summary(src, cfg))
    bands = keep("active_rate_bands", stages.active_rate_bands(src, cfg))
    payments = keep("month_payments", stages.month_payments(src, cfg, cases=cases))
    daily = keep("daily_paid_total", stages.daily_paid_total(aged))
    matched = keep("matched_payments", stages.matched_payments(src, cfg, aged=aged, payments=payments))
    keep("commission_fact", stages.commission_rows(src, cfg, {
        "aged_invoices": aged, "matched_payments": matched, "promise_summary": promises,
        "case_debtors": debtors, "daily_paid_total": daily, "active_rate_bands": bands}))
    counts = [stored[name].agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("model"), "row_count") for name in BUILD_STAGES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stored_fact(spark: SparkSession, src: Sources, cfg: RunConfig, folder: str) -> DataFrame:
    """The fact stored by ``commission_build`` in ``folder``, building it first if absent."""
    path = f"{folder}/commission_fact"
    if not exists(spark, f"{path}/_SUCCESS"):
        commission_build(spark, src, cfg, folder)
    return spark.read.parquet(path)


def commission_export(spark: SparkSession, src: Sources, cfg: RunConfig, build_folder: str,
                      export_folder: str) -> DataFrame:
    """Write the detail and summary outputs from the stored fact; return the run totals."""
    fact = stored_fact(spark, src, cfg, build_folder)
    reports.write_reports(fact, export_folder)
    return reports.run_totals(fact, cfg.as_of)


def month_backfill(spark: SparkSession, src: Sources, cfg: RunConfig, dates: Sequence[dt.date],
                   folder: str) -> DataFrame:
    """Rerun the fact for several run dates and store each in its load-date partition.

    Each month replaces its own partition, also with no rows, and other months stay as
    they were.  The invoice totals don't depend on the run date, so they are stored once
    for all months.  Returns the run totals per requested run date, reading the stored
    partitions back.
    """
    dates = list(dict.fromkeys(dates))
    totals = materialize(stages.invoice_totals(stages.deduped_invoices(src, cfg)), f"{folder}/_invoice_totals")
    for d in dates:
        run = cfg.with_as_of(d)
        fact = output(stages.commission_rows(src, run, {"aged_invoices": stages.age(totals, run)}), "commission_fact")
        fact.drop("data_carga").write.mode("overwrite").parquet(f"{folder}/data_carga={d}")
    stored = read_stored(spark, folder, struct_of(OUTPUTS["commission_fact"]))
    wanted = stored.where(F.col("data_carga").isin(dates)).groupBy("data_carga").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("valor_comissao"), F.lit(0)).cast(MONEY).alias("total_commission"))
    runs = spark.createDataFrame([(d, d.strftime("%m/%Y")) for d in dates], "as_of date, month string")
    return (runs.join(wanted, runs["as_of"] == wanted["data_carga"], "left")
                .select("as_of", "month",
                        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                        F.coalesce("total_commission", F.lit(0)).cast(MONEY).alias("total_commission")))


def all_clients_commission(src: Sources, cfg: RunConfig) -> DataFrame:
    """Run totals of the commission fact of every client, computed in one plan.

    The stages carry ``client_id`` and join promises and rate bands on it, so each
    client sees only its own rows; clients with an empty fact report 0 and 0.00.
    """
    fact = stages.commission_rows(src, cfg.with_client(None))
    totals = fact.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("valor_comissao"), F.lit(0)).cast(MONEY).alias("total_commission"))
    clients = src.cases.select("client_id").distinct()
    return (clients.join(totals, "client_id", "left")
                   .select("client_id", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                           F.coalesce("total_commission", F.lit(0)).cast(MONEY).alias("total_commission")))
