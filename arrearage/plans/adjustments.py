"""What a closed month's commission would be with later knowledge or another age."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.functions import commission, prorate
from arrearage.operators import listed, number_within, range_join, splittable_join
from arrearage.plans import stages
from arrearage.schemas import MONEY
from arrearage.sources.tables import Sources

BAND = ("dpd_on_payment_day_from", "dpd_on_payment_day_to")


def late_payment_adjustments(src: Sources, cfg: RunConfig, dates: Sequence[dt.date]) -> DataFrame:
    """Per run date and case with payments recorded after it: commission as closed and as of now.

    A late payment can change which invoices the case's other payments pair with, so all of
    the case's payments are paired twice, without the late ones and with them.  Invoices,
    their numbers and their day totals don't depend on the run date; they are built once, for
    cases with late payments only, and every run date and both versions join them together.
    """
    dates = list(dict.fromkeys(dates))
    paid_in_month = reduce(DataFrame.unionByName, [
        stages.month_payments(src, cfg.with_as_of(d)).select(
            F.lit(d).alias("as_of"), "case_id", "payment_id", "payment_date", "payed_capital",
            F.coalesce(F.col("payment_insert_date") > F.lit(d), F.lit(False)).alias("is_late")) for d in dates])
    late = paid_in_month.where("is_late").groupBy("as_of", "case_id").agg(F.count("*").alias("late_payments"))
    versions = F.explode(F.when(F.col("is_late"), F.array(F.lit("current"))).otherwise(F.array(F.lit("closed"), F.lit("current"))))
    payments = splittable_join(paid_in_month, late.select("as_of", "case_id"), ["as_of", "case_id"], "inner").select("*", versions.alias("version"))
    payments = number_within(payments, ["as_of", "version", "case_id"], stages.payment_order(), "place", bound=src.largest_case("payments"))

    run = cfg.with_as_of(dates[0])
    aged = stages.aged_invoices(_only_cases(src, late), run)
    paid = stages.paid(aged)
    invoices = number_within(paid, ["case_id"], stages.paid_invoice_order(), "place", bound=src.largest_case("invoices"))
    invoices = splittable_join(invoices.select("case_id", "place", "update_date", "valor_pago_invoice", "data_vencimento", "dpd_invoice", "live_dpd"),
                               stages.daily_paid_total(aged).withColumnRenamed("update_dia", "update_date"), ["case_id", "update_date"])
    share = prorate("payed_capital", "valor_pago_invoice", "valor_pago_total_dia")
    age = F.coalesce(F.datediff("as_of", "data_vencimento"), "dpd_invoice", "live_dpd")
    pairs = splittable_join(payments, invoices, ["case_id", "place"], "inner").select("as_of", "version", "case_id", share.alias("share"), age.alias("age"))
    bands = reduce(DataFrame.unionByName, [stages.active_rate_bands(src, cfg.with_as_of(d)).select(F.lit(d).alias("as_of"), *BAND, "commission_rate")
                                           for d in dates])
    earned = commission("share", "commission_rate")
    sums = range_join(pairs, bands, "age", *BAND, keys=["as_of"]).groupBy("as_of", "case_id").agg(
        *[F.sum(F.when(F.col("version") == v, earned)).alias(f"{v}_commission") for v in ("closed", "current")])
    closed, current = (F.coalesce(f"{v}_commission", F.lit(0)).cast(MONEY) for v in ("closed", "current"))
    return late.join(sums, ["as_of", "case_id"], "left").select(
        "as_of", "case_id", "late_payments", closed.alias("closed_commission"), current.alias("current_commission"),
        (current - closed).alias("adjustment"))


def _only_cases(src: Sources, wanted: DataFrame) -> Sources:
    """The sources with the wanted cases only; everything else follows from the case table."""
    cases = src.cases.join(listed(wanted.select("case_id").distinct()), "case_id", "left_semi")
    return Sources(**{**dict(src.items()), "cases": cases})


def payment_day_commission(src: Sources, cfg: RunConfig) -> DataFrame:
    """Each paired payment's commission with the invoice aged to the run day and to the payment day."""
    fact = stages.commission_rows(src, cfg).where(F.col("payed_capital_proporcional").isNotNull())
    copied = ("payment_id", "payment_date", "payed_capital_proporcional", "data_vencimento", "dpd_final")
    paired = fact.groupBy("invoice_id").agg(*[F.first(c).alias(c) for c in copied], F.sum("valor_comissao").alias("run_day"))
    paired = paired.withColumn("payment_day_dpd", F.when(F.col("data_vencimento").isNull(), F.col("dpd_final"))
                               .otherwise(F.datediff("payment_date", "data_vencimento")))
    bands = stages.active_rate_bands(src, cfg).drop("client_id")
    earned = F.sum(commission("payed_capital_proporcional", "commission_rate"))
    same = [c for c in paired.columns if c != "data_vencimento"]
    sums = range_join(paired, bands, "payment_day_dpd", *BAND).groupBy(*same).agg(earned.alias("payment_day"))
    run_day, payment_day = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("run_day", "payment_day"))
    return sums.select("invoice_id", *copied[:3], F.col("dpd_final").alias("run_day_dpd"), "payment_day_dpd",
                       run_day.alias("run_day_commission"), payment_day.alias("payment_day_commission"),
                       (run_day - payment_day).alias("difference"))
