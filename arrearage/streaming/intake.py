"""Streaming versions of the payment intake, daily collections and description parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from arrearage.config import RunConfig
from arrearage.functions import (labelled_field, repair_due_date, title_code, written_dpd)
from arrearage.functions.dates import in_month
from arrearage.schemas import MONEY, SOURCES, struct_of
from arrearage.plans.stages import PAYMENT_COLUMNS
from arrearage.sources.storage import read_stored


def landing_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one source's Parquet files, with the source's declared schema.

    Files are taken in arrival (modification) order; ``files_per_batch`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(struct_of(SOURCES[name])).option("pathGlobFilter",
                                                                      pattern or f"{name}*.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_once(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(rows: DataFrame, out: str) -> DataFrame:
    """Append a stream's new rows to the table at ``out`` and return the table.

    The file sink commits each batch together with the checkpoint, so a restart after a stop
    loses and repeats no row.
    """
    query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(availableNow=True).start(f"{out}/table"))
    run_once(query)
    return read_stored(rows.sparkSession, f"{out}/table", rows.schema)


def month_payments_stream(spark: SparkSession, cases: DataFrame, landing: str, out: str,
                          cfg: RunConfig, pattern: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append the client's payments dated in the run month to the table at ``out``.

    Payments recorded weeks after their date still count, whatever batch carries them.
    The filter and the semi join with the static client cases are stateless, and the
    file sink commits each batch with the checkpoint, so the table ends up holding
    exactly the month's payments, repeats included.  Returns the table.
    """
    client = cases if cfg.client_id is None else cases.where(F.col("client_id") == cfg.client_id)
    stream = landing_stream(spark, landing, "payments", pattern, files_per_batch)
    kept = (stream.where(in_month("payment_date", cfg.as_of))
                  .join(client.select("case_id"), "case_id", "left_semi")
                  .select(*PAYMENT_COLUMNS))
    return append_stream(kept, out)


def daily_collections_stream(spark: SparkSession, cases: DataFrame, landing: str, out: str,
                             cfg: RunConfig, pattern: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep per-day collection totals of the run month current as payments arrive.

    Each micro-batch is reduced to partial totals per (day, case) and stored by day and
    batch id, replacing any earlier attempt of the same batch, so a restarted batch is
    never counted twice.  The per-day table is then rebuilt from the partials of the days
    that the batch touched.  Distinct cases stay exact because partials keep the case.
    """
    client = cases if cfg.client_id is None else cases.where(F.col("client_id") == cfg.client_id)
    stream = landing_stream(spark, landing, "payments", pattern, files_per_batch)
    kept = (stream.where(in_month("payment_date", cfg.as_of))
                  .join(client.select("case_id"), "case_id", "left_semi"))
    partials_path, totals_path = f"{out}/partials", f"{out}/totals"

    def merge(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("payment_date", "case_id").agg(
            F.count(F.lit(1)).alias("payments"), F.sum("payed_capital").alias("amount"))
        (partial.withColumns({"day": F.col("payment_date"), "batch_id": F.lit(batch_id)})
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "batch_id").parquet(partials_path))
        stored = read_stored(batch.sparkSession, partials_path, StructType(
            [*partial.schema, StructField("day", DateType()), StructField("batch_id", LongType())]))
        days = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        stored = stored.where(F.col("day").isin(days))
        totals = stored.groupBy("payment_date").agg(
            F.sum("payments").cast("bigint").alias("payments"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
            F.countDistinct("case_id").alias("cases"))
        (totals.withColumn("day", F.col("payment_date"))
               .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("day").parquet(totals_path))

    query = (kept.writeStream.foreachBatch(merge)
                 .option("checkpointLocation", f"{out}/_checkpoint")
                 .trigger(availableNow=True).start())
    run_once(query)
    columns = f"payment_date date, payments bigint, amount {MONEY}, cases bigint"
    return read_stored(spark, totals_path, f"{columns}, day date").drop("day")


def parse_descriptions(invoices: DataFrame) -> DataFrame:
    """Title code, date texts, repaired due date and written DPD of each invoice row."""
    text = F.col("description")
    c, v = labelled_field(text, "Competencia:"), labelled_field(text, "Vencimento:")
    return invoices.select("invoice_id", title_code(text).alias("codigo_titulo"),
                           c.alias("competencia_raw"), v.alias("vencimento_raw"),
                           repair_due_date(v, c).alias("data_vencimento"),
                           written_dpd(text).alias("dpd_invoice"))


def invoice_parse_stream(spark: SparkSession, landing: str, out: str, pattern: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Append the parsed fields of every arriving invoice row to the table at ``out``."""
    stream = landing_stream(spark, landing, "invoices", pattern, files_per_batch)
    return append_stream(parse_descriptions(stream), out)
