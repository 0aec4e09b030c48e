"""Data-quality checks and audits of the sources and of the commission stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearage.config import RunConfig
from arrearage.functions import (due_date_source, labelled_field, parse_dmy, repair_due_date,
                                 safe_int, title_code, written_dpd)
from arrearage.operators import dedup_losers as losers_of
from arrearage.operators import listed
from arrearage.plans import stages
from arrearage.sources.tables import Sources


def _rows() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def dedup_losers(src: Sources, cfg: RunConfig) -> DataFrame:
    """Every coded invoice row the title deduplication drops, with the row it kept."""
    dated = stages.dated_invoices(src, cfg).where(stages.has_title_code())
    return losers_of(dated, stages.dedup_keys(), stages.dedup_order(), dated.columns,
                     "invoice_id", "kept_invoice_id")


def invoice_dates(invoices: DataFrame) -> DataFrame:
    """Competence and due texts of each invoice row with the dates read from them."""
    text = F.col("description")
    c, v = labelled_field(text, "Competencia:"), labelled_field(text, "Vencimento:")
    return invoices.select("invoice_id", "case_id", "description",
                           c.alias("competencia_raw"), v.alias("vencimento_raw"))


def due_date_repair(invoices: DataFrame) -> DataFrame:
    rows = invoice_dates(invoices)
    c, v = F.col("competencia_raw"), F.col("vencimento_raw")
    return rows.select("invoice_id", "case_id", "description", "competencia_raw", "vencimento_raw",
                       parse_dmy(c).alias("competencia"), parse_dmy(v).alias("vencimento_original"),
                       repair_due_date(v, c).alias("data_vencimento"),
                       due_date_source(v, c).alias("repair"))


def date_repair_audit(src: Sources) -> DataFrame:
    """How each invoice row's due date was obtained, and how many changed."""
    rows = due_date_repair(src.invoices)
    changed = F.col("vencimento_original").isNotNull() & \
        ~F.col("data_vencimento").eqNullSafe(F.col("vencimento_original"))
    return rows.groupBy("repair").agg(_rows().alias("rows"), _count_if(changed).alias("changed"))


def description_parse_audit(src: Sources) -> DataFrame:
    """Per client: invoice rows and how many yield each description field."""
    counts = {"invoices": _rows(), "with_code": _count_if(title_code("description") != ""),
              "with_competence": F.count("competencia"), "with_due": F.count("vencimento_original"),
              "with_repaired": F.count("data_vencimento"), "with_dpd": F.count(written_dpd("description"))}
    # Counted per case before the join: texts stay where they are read, and a large case
    # sends one row per task.
    cases = due_date_repair(src.invoices).groupBy("case_id").agg(*[c.alias(n) for n, c in counts.items()])
    return (cases.join(src.cases.select("case_id", "client_id"), "case_id")
                 .groupBy("client_id").agg(*[F.sum(n).alias(n) for n in counts]))


INVOICE_COLUMNS = ["invoice_id", "case_id", "invoice_number", "update_date", "original_capital",
                   "actual_capital", "description"]


def classify_invoices(src: Sources) -> DataFrame:
    """Every invoice row with ``reasons``: ``''`` for accepted rows.

    Reasons, in order: ``unknown_case``, ``no_capital``, ``no_description`` and
    ``repeated_row`` (all but one of each set of identical rows).  Only rows whose invoice
    id repeats are compared, collapsed with a count and expanded again; the others, with
    their long texts, are not moved while the lists of repeated ids and of unknown cases
    are short enough to broadcast.
    """
    invoices = src.invoices
    ids = listed(invoices.groupBy(F.col("invoice_id").alias("_id")).agg(_rows().alias("_n"))
                         .where(F.col("_n") > 1).select("_id"))
    same_id = F.col("invoice_id").eqNullSafe(F.col("_id"))
    repeated = invoices.join(ids, same_id, "left_semi").groupBy(*INVOICE_COLUMNS).agg(_rows().alias("_copies"))
    repeated = repeated.select(*INVOICE_COLUMNS,
                               F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    single = invoices.join(ids, same_id, "left_anti").select(*INVOICE_COLUMNS, F.lit(1).alias("_copy"))
    unknown = listed(invoices.select("case_id").distinct().join(src.cases, "case_id", "left_anti")
                             .select(F.col("case_id").alias("_case")))
    unknown = unknown.withColumn("_unknown", F.lit(True))
    rows = single.unionByName(repeated).join(unknown, F.col("case_id").eqNullSafe(F.col("_case")), "left")
    flags = [
        F.when(F.col("_unknown"), F.lit("unknown_case")),
        F.when(F.col("original_capital").isNull() | F.col("actual_capital").isNull(), F.lit("no_capital")),
        F.when(F.col("description").isNull() | F.col("description").rlike("^\\s*$"),
               F.lit("no_description")),
        F.when(F.col("_copy") > 1, F.lit("repeated_row")),
    ]
    return rows.select(*INVOICE_COLUMNS, F.concat_ws(",", *flags).alias("reasons"))


def invoice_quarantine(src: Sources) -> DataFrame:
    return classify_invoices(src).where(F.col("reasons") != "")


def capital_anomalies(src: Sources) -> DataFrame:
    """Invoice rows with missing capital, negative remaining or remaining above billed."""
    o, a = F.col("original_capital"), F.col("actual_capital")
    anomaly = (F.when(o.isNull(), "missing_original").when(a.isNull(), "missing_actual")
                .when(a < 0, "negative_remaining").when(a > o, "remaining_above_billed"))
    return (src.invoices.select("invoice_id", "case_id", "original_capital", "actual_capital",
                                anomaly.alias("anomaly"))
                        .where(F.col("anomaly").isNotNull()))


def attribute_conflicts(src: Sources, cfg: RunConfig) -> DataFrame:
    """Cases with two or more live-DPD attribute rows, and how many distinct texts."""
    attrs = src.case_attributes.where(F.col("case_attribute_type_id") == cfg.live_dpd_attribute)
    return (attrs.groupBy("case_id").agg(_rows().alias("attribute_rows"),
                                         F.countDistinct("case_attribute_value").alias("distinct_values"))
                 .where(F.col("attribute_rows") >= 2))


def broken_debtor_links(src: Sources, cfg: RunConfig) -> DataFrame:
    """Client cases whose case-debtor-person chain is broken, with the reason."""
    cases = stages.client_cases(src, cfg).select("case_id", "debtor_id")
    debtors = src.debtors.select("debtor_id", "persons_id", F.lit(True).alias("_debtor"))
    persons = src.persons.select("persons_id", F.lit(True).alias("_person"))
    chain = cases.join(debtors, "debtor_id", "left").join(persons, "persons_id", "left")
    reason = (F.when(F.col("debtor_id").isNull(), "no debtor id")
               .when(F.col("_debtor").isNull(), "debtor missing")
               .when(F.col("_person").isNull(), "person missing"))
    return chain.select("case_id", "debtor_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def rate_band_conflicts(src: Sources, cfg: RunConfig) -> DataFrame:
    """Unordered pairs of one client's valid bands whose closed day ranges overlap.

    The rate table is configuration, a few rows per client.  Bands are still paired
    through day buckets rather than all pairs per client: only bands sharing a bucket
    are compared, and a pair is kept in the bucket where its overlap starts.
    """
    valid = stages.active_rate_bands(src, cfg.with_client(None))
    lo, hi, rate = "dpd_on_payment_day_from", "dpd_on_payment_day_to", "commission_rate"
    ident = Window.partitionBy("client_id").orderBy(lo, hi, rate)
    bands = valid.withColumn("_id", F.row_number().over(ident))
    widest = F.max(F.col(hi).cast("long") - F.col(lo) + 1).over(Window.partitionBy("client_id"))
    width = F.greatest(F.lit(1), F.ceil(widest / 16))
    bands = bands.withColumn("_w", width).where(F.col(lo) <= F.col(hi)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(lo) / F.col("_w")), F.floor(F.col(hi) / F.col("_w")))))
    a = bands.select(*[F.col(c).alias(f"a_{c}") for c in bands.columns])
    b = bands.select(*[F.col(c).alias(f"b_{c}") for c in bands.columns])
    pairs = a.join(b, (F.col("a_client_id") == F.col("b_client_id")) & (F.col("a__bucket") == F.col("b__bucket"))
                   & (F.col("a__id") < F.col("b__id"))
                   & (F.col(f"a_{lo}") <= F.col(f"b_{hi}")) & (F.col(f"b_{lo}") <= F.col(f"a_{hi}")))
    start = F.greatest(F.col(f"a_{lo}"), F.col(f"b_{lo}"))
    pairs = pairs.where(F.floor(start / F.col("a__w")) == F.col("a__bucket"))
    def side(p: str) -> Column:
        return F.struct(F.col(f"{p}_{lo}").alias("f"), F.col(f"{p}_{hi}").alias("t"),
                        F.col(f"{p}_{rate}").alias("r"))

    first, second = side("a"), side("b")
    low_pair = F.when(first <= second, first).otherwise(second)
    high_pair = F.when(first <= second, second).otherwise(first)
    return pairs.select(F.col("a_client_id").alias("client_id"),
                        low_pair.getField("f").alias("from_1"), low_pair.getField("t").alias("to_1"),
                        low_pair.getField("r").alias("rate_1"),
                        high_pair.getField("f").alias("from_2"), high_pair.getField("t").alias("to_2"),
                        high_pair.getField("r").alias("rate_2"))


def repeated_payment_ids(src: Sources) -> DataFrame:
    """Payment ids on two or more rows, and whether all their rows are identical."""
    variants = src.payments.groupBy(*src.payments.columns).agg(_rows().alias("_n"))
    return (variants.groupBy("payment_id").agg(F.sum("_n").alias("copies"), _rows().alias("_variants"))
                    .where(F.col("copies") >= 2)
                    .select("payment_id", "copies", (F.col("_variants") == 1).alias("identical")))


def orphan_payments(src: Sources) -> DataFrame:
    """Payment rows naming a case that does not exist."""
    return src.payments.join(src.cases.select("case_id"), "case_id", "left_anti")


def promise_client_mismatch(src: Sources) -> DataFrame:
    """Promise rows whose client is null or not the client owning the case."""
    cases = src.cases.select("case_id", F.col("client_id").alias("case_client_id"))
    rows = src.promises.join(cases, "case_id")
    return rows.where(F.col("client_id").isNull() | (F.col("client_id") != F.col("case_client_id")))


def clients_without_rates(src: Sources, cfg: RunConfig) -> DataFrame:
    """Clients with cases but no rate band valid on the run date."""
    bands = stages.active_rate_bands(src, cfg.with_client(None)).select("client_id")
    clients = src.cases.groupBy("client_id").agg(_rows().alias("cases"))
    return clients.join(bands, "client_id", "left_anti")


def band_rate_mismatches(src: Sources, cfg: RunConfig) -> DataFrame:
    """Fact rows whose label percentage differs from the applied rate, or has no label."""
    fact = stages.commission_rows(src, cfg).where(F.col("commission_rate").isNotNull())
    pct = F.regexp_extract(F.col("fase"), "([0-9]+)%", 1)
    fact = fact.withColumn("label_pct", F.when(pct != "", pct.try_cast("int")))
    return fact.where(F.col("label_pct").isNull()
                      | (F.col("label_pct") != F.col("commission_rate") * 100))


def missed_late_payments(src: Sources, cfg: RunConfig) -> DataFrame:
    """Client payments recorded in a later calendar month than they were made."""
    cases = stages.client_cases(src, cfg).select("case_id")
    pd_, ins = F.col("payment_date"), F.col("payment_insert_date")
    late = src.payments.where(pd_.isNotNull() & ins.isNotNull()
                              & (F.trunc(ins, "month") > F.trunc(pd_, "month")))
    return late.join(cases, "case_id", "left_semi").withColumn("lag_days", F.datediff(ins, pd_))


def case_live_dpd(src: Sources, cfg: RunConfig) -> DataFrame:
    attrs = src.case_attributes.where(F.col("case_attribute_type_id") == cfg.live_dpd_attribute)
    return attrs.select("case_id", "case_attribute_value",
                        safe_int("case_attribute_value").alias("live_dpd"))
