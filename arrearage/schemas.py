"""Declared schemas of the eight sources and of every published output.

Schemas are written as Spark DDL so that they read like the data contract.  The
output schemas fix column order and type; ``conform`` projects a frame onto one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"
RATE = "decimal(9,4)"

SOURCES = {
    "cases": "case_id bigint, client_id int, ref_number string, client_ref_number string, "
             "case_statute_id int, debtor_id bigint",
    "invoices": "invoice_id bigint, case_id bigint, invoice_number string, update_date timestamp_ntz, "
                "original_capital decimal(18,2), actual_capital decimal(18,2), description string",
    "case_attributes": "case_id bigint, case_attribute_type_id int, case_attribute_value string",
    "debtors": "debtor_id bigint, persons_id bigint",
    "persons": "persons_id bigint, persons_born_number string",
    "payments": "case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), "
                "payment_insert_date date, payment_insert_time string, pay_insert_filename string, "
                "payment_insert_user string",
    "promises": "case_id bigint, client_id int, promise_date date, promise_capital decimal(18,2), "
                "contact_date date",
    "rate_bands": "client_id int, dpd_on_payment_day_from int, dpd_on_payment_day_to int, "
                  "commission_rate decimal(9,4), date_from date, date_to date",
}

SOURCE_NAMES = tuple(SOURCES)

_PAYMENT = ("case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), "
            "payment_insert_date date, payment_insert_time string, pay_insert_filename string, "
            "payment_insert_user string")

_PARSED_HEAD = ("case_id bigint, ref_number string, client_ref_number string, live_dpd int, "
                "invoice_id bigint, invoice_number string, update_date date, "
                "invoice_original_capital decimal(18,2), invoice_actual_capital decimal(18,2), "
                "codigo_titulo string")

OUTPUTS = {
    "client_cases": "case_id bigint, ref_number string, client_ref_number string, case_statute_id int, "
                    "debtor_id bigint",
    "parsed_invoices": _PARSED_HEAD + ", competencia_raw string, vencimento_raw string, dpd_invoice int",
    "dated_invoices": _PARSED_HEAD + ", dpd_invoice int, competencia_description date, "
                      "vencimento_original date, vencimento_description date",
    "deduped_invoices": _PARSED_HEAD + ", dpd_invoice int, competencia_description date, "
                        "vencimento_original date, vencimento_description date, rn_titulo int",
    "aged_invoices": "case_id bigint, ref_number string, client_ref_number string, invoice_id bigint, "
                     "invoice_number string, actual_capital_total decimal(18,2), "
                     "original_capital_total decimal(18,2), valor_pago decimal(18,2), "
                     "valor_pago_invoice decimal(18,2), status_pagamento string, live_dpd int, "
                     "dpd_invoice int, competencia date, vencimento_original date, data_vencimento date, "
                     "update_date date, dpd_final int, codigo_titulo string, fase string",
    "case_debtors": "case_id bigint, case_statute_id int, persons_born_number string, documento_tipo string",
    "promise_summary": "case_id bigint, promise_date date, promise_capital decimal(18,2), contact_date date",
    "active_rate_bands": "dpd_on_payment_day_from int, dpd_on_payment_day_to int, commission_rate decimal(9,4)",
    "month_payments": _PAYMENT,
    "daily_paid_total": "case_id bigint, update_dia date, valor_pago_total_dia decimal(18,2)",
    "matched_payments": "invoice_id bigint, " + _PAYMENT,
    "commission_fact": "case_id bigint, ref_number string, client_ref_number string, invoice_id bigint, "
                       "invoice_number string, original_capital_total decimal(18,2), "
                       "actual_capital_total decimal(18,2), valor_pago decimal(18,2), status_pagamento string, "
                       "competencia date, vencimento_original date, data_vencimento date, codigo_titulo string, "
                       "dpd_invoice int, live_dpd int, dpd_final int, fase string, update_date date, "
                       "promise_date date, promise_capital decimal(18,2), contact_date date, "
                       "case_statute_id int, persons_born_number string, documento_tipo string, "
                       "payment_id bigint, payment_date date, payed_capital_original decimal(18,2), "
                       "payed_capital_proporcional decimal(18,2), commission_rate decimal(9,4), "
                       "valor_comissao decimal(18,2), payment_insert_date date, payment_insert_time string, "
                       "pay_insert_filename string, payment_insert_user string, data_carga date",
    "summary_report": "fase string, qtd_invoices bigint, valor_pago_total decimal(18,2), "
                      "commission_rate decimal(9,4), valor_comissao decimal(18,2)",
    "run_totals": "month string, fact_rows bigint, total_commission decimal(18,2)",
    "payment_ranks": "case_id bigint, payment_id bigint, payment_date date, payed_capital decimal(18,2), "
                     "rn_pg int",
    "paid_invoice_ranks": "invoice_id bigint, case_id bigint, invoice_number string, update_date date, "
                          "rn_inv int",
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """``[(name, type)]`` of a DDL string, types in Spark's simple-string form."""
    return [(f.name, f.dataType.simpleString()) for f in struct_of(ddl).fields]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the DDL's columns in order, cast to its types.

    Casts are ANSI casts: a value that does not fit its declared type fails the job
    instead of silently becoming null.
    """
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols: list[Column | str] = []
    for name, typ in columns_of(ddl):
        cols.append(name if have.get(name) == typ else F.col(name).cast(typ).alias(name))
    return df.select(*cols)


def output(df: DataFrame, name: str) -> DataFrame:
    return conform(df, OUTPUTS[name])
