"""Promises to pay: which were current, kept, broken, open or made again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.operators import carry_last, splittable_join
from arrearage.plans.settlement import payments_once
from arrearage.schemas import MONEY
from arrearage.sources.tables import Sources

PROMISE = ["case_id", "contact_date", "promise_date", "promise_capital"]


def dated_promises(promises: DataFrame, cfg: RunConfig) -> DataFrame:
    """The promises that name the client and have both dates, equal rows once."""
    return promises.where((F.col("client_id") == cfg.client_id) & F.col("contact_date").isNotNull()
                          & F.col("promise_date").isNotNull()).select(*PROMISE).distinct()


def promise_before_payment(src: Sources, cfg: RunConfig) -> DataFrame:
    """Each payment with the promise agreed last before it, or on its day.

    Promises and payments of a case are put on one time line, and each payment takes the last
    promise carried up to it.  No payment meets every promise of its case.
    """
    payments = payments_once(src, cfg)
    promises = src.promises.where((F.col("client_id") == cfg.client_id) & F.col("contact_date").isNotNull()).select(*PROMISE).distinct()
    line = (promises.select("case_id", F.col("contact_date").alias("day"), F.struct(*PROMISE[1:]).alias("promise"))
            .unionByName(payments.select("case_id", F.col("payment_date").alias("day"), F.struct(
                "payment_id", "payment_date", "payed_capital").alias("payment")), allowMissingColumns=True))
    order = [F.asc_nulls_first("day"), F.col("payment").isNotNull(), F.asc_nulls_first("promise.promise_date"),
             F.asc_nulls_first("promise.promise_capital"), F.asc("payment.payment_id")]
    found = carry_last(line, ["case_id"], order, ["promise"], bound=src.largest_case("payments") + src.largest_case("promises"))
    return found.where("payment IS NOT NULL").select("case_id", "payment.*", "promise.*").withColumn(
        "days_late", F.datediff("payment_date", "promise_date"))


def first_answers(promises: DataFrame, payments: DataFrame, bound: int | None = None) -> DataFrame:
    """Each of the ``dated_promises`` with the first payment that answers it, as ``answer``.

    Any positive payment from the day of contact to the promised day does.  The first one at
    or after the contact is carried back to the promise; ``answer`` is null if it comes too
    late.  ``bound`` is a number of rows that no case exceeds in both tables together.
    """
    first = payments.where((F.col("payed_capital") > 0) & F.col("payment_date").isNotNull()).groupBy("case_id", "payment_date").agg(
        F.min(F.struct("payment_id", "payed_capital")).alias("paid"))
    line = (promises.select("case_id", F.col("contact_date").alias("day"), F.struct(*PROMISE[1:]).alias("promise"))
            .unionByName(first.select("case_id", F.col("payment_date").alias("day"), F.struct(
                "paid.payment_id", "payment_date", "paid.payed_capital").alias("answer")), allowMissingColumns=True))
    order = [F.desc("day"), F.col("answer").isNull(), F.asc("promise")]
    found = carry_last(line, ["case_id"], order, ["answer"], bound=bound).where("promise IS NOT NULL")
    in_time = F.col("answer.payment_date") <= F.col("promise.promise_date")
    return found.select("case_id", "promise.*", F.when(in_time, F.col("answer")).alias("answer"))


def case_histories(src: Sources, cfg: RunConfig) -> DataFrame:
    """Cases that promised, failed to pay by then, and promised again later."""
    promises = dated_promises(src.promises, cfg)
    bound = src.largest_case("payments") + src.largest_case("promises")
    broken = first_answers(promises, src.payments, bound).where(F.col("answer").isNull() & (F.col("promise_date") < F.lit(cfg.as_of)))
    # The last two contacts of a case tell whether any promise but the broken one came later.
    per_day = promises.groupBy("case_id", "contact_date").agg(F.count("*").alias("promises"))
    contacts = F.reverse(F.array_sort(F.collect_list(F.struct("contact_date", "promises"))))
    last = per_day.groupBy("case_id").agg(F.slice(contacts, 1, 2).alias("last"))
    own = (F.col("last")[0]["contact_date"] == F.col("contact_date")) & (F.col("last")[0]["promises"] == 1)
    other = F.when(own, F.try_element_at("last", F.lit(2))["contact_date"]).otherwise(F.col("last")[0]["contact_date"])
    return (splittable_join(broken, last, ["case_id"], "inner").where(other > F.col("promise_date")).groupBy("case_id")
            .agg(F.count("*").alias("renewed_promises"), F.min("promise_date").alias("first_broken"),
                 F.first(F.col("last")[0]["contact_date"]).alias("last_contact")))


def open_promises_per_day(src: Sources, cfg: RunConfig) -> DataFrame:
    """Promises open on each day and their capital, by a sweep over their first and last days.

    Promises become one opening and one closing change, summed per day before anything else,
    so the running totals and the days in between are as many as the calendar has.
    """
    promises = dated_promises(src.promises, cfg).where("promise_date >= contact_date")
    changes = F.explode(F.array(F.struct(F.col("contact_date").alias("day"), F.lit(1).alias("sign")),
                                F.struct(F.date_add("promise_date", 1).alias("day"), F.lit(-1).alias("sign"))))
    per_day = promises.select("promise_capital", changes.alias("change")).groupBy("change.day").agg(
        F.sum("change.sign").alias("promises"), F.sum(F.coalesce("promise_capital", F.lit(0)) * F.col("change.sign")).alias("capital"))
    in_order = Window.orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("day", F.lead("day").over(in_order).alias("next"), F.sum("promises").over(so_far).alias("open_promises"),
                            F.sum("capital").over(so_far).cast(MONEY).alias("open_capital")).where("open_promises > 0")
    return totals.select(F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "open_promises", "open_capital")


def payment_streaks(src: Sources) -> DataFrame:
    """Unbroken runs of months in which a case paid.

    Payments are summed per case and month first.  Months in a row have the same difference
    between their number in the calendar and their number among the case's paying months.
    """
    row = F.struct("case_id", "payment_date", "payed_capital")
    once = src.payments.groupBy("payment_id").agg(F.min(row).alias("row")).select("row.*")
    months = once.where("payment_date IS NOT NULL AND payed_capital > 0").groupBy("case_id", F.trunc("payment_date", "month").alias("month")).agg(
        F.sum("payed_capital").alias("amount"))
    place = F.row_number().over(Window.partitionBy("case_id").orderBy("month"))
    run = 12 * F.year("month") + F.month("month") - place
    return months.withColumn("run", run).groupBy("case_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
        F.sum("amount").cast(MONEY).alias("amount")).drop("run")
