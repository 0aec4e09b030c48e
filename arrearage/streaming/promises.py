"""Which promises to pay have been answered, while promises and payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.plans.promises import PROMISE
from arrearage.streaming.intake import append_stream, landing_stream

# Promises and payments meet within slices of this many days, so a large case is split.
SLICE_DAYS = 7


def _slice(day: str):
    return F.floor(F.datediff(F.col(day), F.lit("1970-01-01").cast("date")) / SLICE_DAYS)


def promise_answers(spark: SparkSession, promises: tuple[str, str], payments: tuple[str, str], out: str, cfg: RunConfig,
                    files_per_batch: int | None = None) -> DataFrame:
    """Each promise of the client with the first payment that answers it, or nulls.

    ``promises`` and ``payments`` name the folders where files arrive and their patterns.
    Both are taken in as streams and kept as tables under ``out``.  A third stream joins the
    days of promises with the days of payments, each once, so that a case with very many
    payments adds no more than one row a day.

    A payment may be recorded, and a promise arrive, long after its day.  So the join has no
    watermark: it remembers every promised period and paying day, a few bytes each.  On a large
    cluster keep that state on disk, by ``spark.sql.streaming.stateStore.providerClass``.

    A promise is withdrawn from the unanswered ones as soon as a late payment answers it.
    After a stop each stream goes on where it was, and the result is read from the tables.
    """
    promised = landing_stream(spark, promises[0], "promises", promises[1], files_per_batch).where(
        (F.col("client_id") == cfg.client_id) & F.col("contact_date").isNotNull() & F.col("promise_date").isNotNull()).select(*PROMISE)
    paid = landing_stream(spark, payments[0], "payments", payments[1], files_per_batch).where(
        (F.col("payed_capital") > 0) & F.col("payment_date").isNotNull()).select("case_id", "payment_id", "payment_date", "payed_capital")

    periods = promised.where("promise_date >= contact_date").select("case_id", "contact_date", "promise_date").dropDuplicates()
    periods = periods.withColumn("slice", F.explode(F.sequence(_slice("contact_date"), _slice("promise_date"))))
    days = paid.select(F.col("case_id").alias("payer"), "payment_date").dropDuplicates().withColumn("paid_slice", _slice("payment_date"))
    meets = (F.col("case_id") == F.col("payer")) & (F.col("slice") == F.col("paid_slice"))
    answers = periods.join(days, meets & F.col("payment_date").between(F.col("contact_date"), F.col("promise_date"))).select(
        "case_id", "contact_date", "promise_date", "payment_date")

    # In this order every known promise has been looked up, and every answer's payment is known.
    known_promises = append_stream(promised, f"{out}/promises").distinct()
    first_days = append_stream(answers, f"{out}/answers").groupBy("case_id", "contact_date", "promise_date").agg(
        F.min("payment_date").alias("payment_date"))
    known_payments = append_stream(paid, f"{out}/payments")
    first_payments = known_payments.groupBy("case_id", "payment_date").agg(F.min(F.struct("payment_id", "payed_capital")).alias("paid"))
    return (known_promises.join(first_days, ["case_id", "contact_date", "promise_date"], "left")
            .join(first_payments, ["case_id", "payment_date"], "left").select(*PROMISE, "paid.payment_id", "payment_date", "paid.payed_capital"))
