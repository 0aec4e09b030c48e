"""Money followed to the debts that it settles, oldest debt first.

Debts and payments of a case are laid end to end, each in its order, on one line that counts
money.  Every part of the line then belongs to one debt and one payment: that payment covers
that much of that debt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.functions import commission, in_month
from arrearage.operators import carry_last, range_join, running_sum, splittable_join
from arrearage.plans import stages
from arrearage.schemas import MONEY
from arrearage.sources.tables import Sources


def debts(src: Sources, cfg: RunConfig) -> DataFrame:
    """Each of the client's invoices once, with what was billed and when it was due."""
    billed = F.col("invoice_original_capital")
    return (stages.deduped_invoices(src, cfg).where(billed > 0).groupBy("invoice_id")
            .agg(F.min("case_id").alias("case_id"), F.min("vencimento_description").alias("due"), F.min(billed).alias("billed")))


def payments_once(src: Sources, cfg: RunConfig) -> DataFrame:
    """Each payment on the client's cases once, repeated rows left out."""
    cases = stages.client_cases(src, cfg).select("case_id")
    rows = src.payments.select("payment_id", F.struct("case_id", "payment_date", "payed_capital").alias("row"))
    return rows.groupBy("payment_id").agg(F.min("row").alias("row")).select("payment_id", "row.*").join(cases, "case_id", "left_semi")


def settle(src: Sources, cfg: RunConfig) -> DataFrame:
    """``(case_id, payment_id, payment_date, invoice_id, due, covered)``: what pays for what.

    Reversals take money off a case's last payments, so all that counts is the sum that is
    left: payments stop counting where the line reaches it.
    """
    money = payments_once(src, cfg).where(F.col("payment_date").isNotNull())
    left = money.groupBy("case_id").agg(F.sum("payed_capital").cast(MONEY).alias("money")).where("money > 0")
    most_payments, most_invoices = src.largest_case("payments"), src.largest_case("invoices")
    paid = running_sum(money.where("payed_capital > 0"), ["case_id"], [F.asc("payment_date"), F.asc("payment_id")],
                       "payed_capital", "end", bound=most_payments)
    owed = running_sum(debts(src, cfg), ["case_id"], [F.asc_nulls_last("due"), F.asc("invoice_id")], "billed", "end",
                       bound=most_invoices)
    begin = (F.col("end") - F.col("payed_capital")).cast(MONEY).alias("begin")
    ends = (paid.select("case_id", "end", F.col("payment_id").alias("id"), F.struct("payment_id", "payment_date", begin, "end").alias("payment"))
            .unionByName(owed.select("case_id", "end", F.col("invoice_id").alias("id"), F.struct(
                "invoice_id", "due", (F.col("end") - F.col("billed")).cast(MONEY).alias("begin"), "end").alias("debt")),
                allowMissingColumns=True)
            .unionByName(left.select("case_id", F.col("money").alias("end"), "money"), allowMissingColumns=True))
    # From the far end back, each part up to an end takes the payment and the debt that end next.
    order = [F.desc("end"), F.col("payment").isNull(), F.col("debt").isNull(), F.asc("id")]
    parts = carry_last(ends, ["case_id"], order, ["payment", "debt", "money"], bound=most_payments + most_invoices + 1)
    covered = F.least("payment.end", "debt.end", "money") - F.greatest("payment.begin", "debt.begin")
    known = F.col("payment").isNotNull() & F.col("debt").isNotNull() & F.col("money").isNotNull()
    return (parts.where(known).withColumn("covered", covered.cast(MONEY)).where("covered > 0")
                 .select("case_id", "payment.payment_id", "payment.payment_date", "debt.invoice_id", "debt.due", "covered"))


def settled_commission(src: Sources, cfg: RunConfig) -> DataFrame:
    """Per case, the month's commission by settled debts beside that by pairing in order."""
    aged = stages.shared_aged_invoices(src, cfg)
    settled = settle(src, cfg).where(in_month("payment_date", cfg.as_of))
    bands = stages.active_rate_bands(src, cfg).drop("client_id")
    earning = range_join(splittable_join(settled, aged.select("invoice_id", "dpd_final"), ["invoice_id"]), bands,
                         "dpd_final", "dpd_on_payment_day_from", "dpd_on_payment_day_to")
    fact = stages.commission_rows(src, cfg, {"aged_invoices": aged})
    rows = (settled.select("case_id", F.col("covered").alias("settled"))
            .unionByName(earning.select("case_id", commission("covered", "commission_rate").alias("settled_commission")),
                         allowMissingColumns=True)
            .unionByName(fact.select("case_id", F.col("valor_comissao").alias("paired_commission")), allowMissingColumns=True))
    sums = rows.groupBy("case_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c)
                                         for c in ("settled", "settled_commission", "paired_commission")])
    return sums.withColumn("difference", F.col("settled_commission") - F.col("paired_commission"))


def recovery_by_due_month(src: Sources, cfg: RunConfig) -> DataFrame:
    """How much of the debt due in each month came in, by months since then.

    Money is summed per due month and month of payment first, so the running sums go over
    calendar months only.
    """
    due_month, month = F.trunc("due", "month"), F.trunc("payment_date", "month")
    months_after = (12 * (F.year(month) - F.year("due_month")) + F.month(month) - F.month("due_month")).cast("int")
    billed = debts(src, cfg).where("due IS NOT NULL").groupBy(due_month.alias("due_month")).agg(F.sum("billed").cast(MONEY).alias("billed"))
    came = (settle(src, cfg).where("due IS NOT NULL").withColumn("due_month", due_month)
            .groupBy("due_month", months_after.alias("months_after")).agg(F.sum("covered").cast(MONEY).alias("recovered")))
    so_far = Window.partitionBy("due_month").orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    came = came.withColumn("recovered_to_date", F.sum("recovered").over(so_far).cast(MONEY))
    return billed.join(came, "due_month", "left").select(
        "due_month", "months_after", "billed", *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("recovered", "recovered_to_date")],
        (F.coalesce("recovered_to_date", F.lit(0)).cast("double") / F.col("billed").cast("double")).alias("recovery_rate"))
