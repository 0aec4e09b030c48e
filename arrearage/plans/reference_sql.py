"""Reference SQL, in the DuckDB dialect, stating what the queries return.

Each query is a plain ``SELECT`` over the source tables registered as views under
their names (``cases``, ``invoices``, ...), for client 516 and run date 2026-04-30.
The SQL is written independently of the Spark code, straight from the rules, and the
tests compare both.  Shared steps are composed from the fragments below.
"""

from __future__ import annotations

from arrearage.schemas import OUTPUTS

# The commission fact without what it takes from the debtor, which the tests check by themselves.
DEBTOR_COLUMNS = ("case_statute_id", "persons_born_number", "documento_tipo")
FACT_COLUMNS = [name for name in (column.split()[0] for column in OUTPUTS["commission_fact"].split(", ")) if name not in DEBTOR_COLUMNS]

CLIENT = "516"
AS_OF = "DATE '2026-04-30'"
MONTH_START = "DATE '2026-04-01'"
NEXT_MONTH = "DATE '2026-05-01'"


def _read_dmy(t: str) -> str:
    """A ``d.m.yyyy`` text as a date, null unless it is a real calendar date."""
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({t}, '%d.%m.%Y') AS DATE) END")


def _swap(t: str) -> str:
    return f"(substring({t}, 4, 2) || '.' || substring({t}, 1, 2) || '.' || substring({t}, 7, 4))"


def _repaired(v: str, c: str) -> str:
    chosen = (f"CASE WHEN {c} IS NULL THEN {_read_dmy(v)} "
              f"WHEN {v} IS NOT NULL AND substring({v}, 4, 2) <> substring({c}, 4, 2) THEN {_read_dmy(_swap(v))} "
              f"ELSE {_read_dmy(v)} END")
    return f"coalesce({chosen}, {_read_dmy(_swap(c))})"


def _field(d: str, label: str) -> str:
    return f"nullif(trim(regexp_extract({d}, '(?i){label}([^\\r\\n]{{0,50}})', 1), ' '), '')"


def _code(d: str) -> str:
    return (f"CASE WHEN regexp_matches({d}, '(?i)NN:') "
            f"THEN trim(regexp_extract({d}, '(?i)NN:([^\\r\\n]*)', 1), ' ') "
            f"WHEN regexp_matches({d}, '(?i)Titulo:') "
            f"THEN trim(regexp_extract({d}, '(?i)Titulo:([^\\r\\n]*)', 1), ' ') END")


def _dpd(d: str) -> str:
    run = f"regexp_extract(regexp_extract({d}, '(?is)DPD:(.{{0,20}})', 1), '^ *([0-9-]*)', 1)"
    return f"CASE WHEN regexp_matches({run}, '^-?[0-9]+$') THEN TRY_CAST({run} AS INTEGER) END"


def _int(t: str) -> str:
    s = f"trim({t}, ' ')"
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END"


def _band(days: str) -> str:
    bands = [("A", 1, 30, 6), ("B", 31, 60, 11), ("C", 61, 90, 13), ("D", 91, 120, 15),
             ("E", 121, 180, 18), ("F", 181, 240, 20), ("G", 241, 270, 21), ("H", 271, 300, 22),
             ("I", 301, 330, 24), ("J", 331, 360, 28), ("K", 361, 540, 30), ("L", 541, 720, 35),
             ("M", 721, 1440, 40), ("N", 1441, 1800, 40), ("O", 1801, 99999, 40)]
    whens = " ".join(f"WHEN {days} BETWEEN {a} AND {b} THEN '{k} - {a} A {b} | {p}%'" for k, a, b, p in bands)
    return f"CASE {whens} ELSE '' END"


def _prorate(amount: str, part: str, total: str) -> str:
    n = f"(CAST({amount} * 100 AS HUGEINT) * CAST({part} * 100 AS HUGEINT))"
    d = f"CAST({total} * 100 AS HUGEINT)"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END"
    return f"CASE WHEN {d} <> 0 THEN CAST(CAST({signed} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END"


PARSED = f"""
client_cases AS (
  SELECT case_id, ref_number, client_ref_number, case_statute_id, debtor_id
  FROM cases WHERE client_id = {CLIENT}),
parsed_invoices AS (
  SELECT c.case_id, c.ref_number, c.client_ref_number, {_int('a.case_attribute_value')} AS live_dpd,
         i.invoice_id, i.invoice_number, CAST(i.update_date AS DATE) AS update_date,
         i.original_capital AS invoice_original_capital, i.actual_capital AS invoice_actual_capital,
         {_code('i.description')} AS codigo_titulo,
         {_field('i.description', 'Competencia:')} AS competencia_raw,
         {_field('i.description', 'Vencimento:')} AS vencimento_raw,
         {_dpd('i.description')} AS dpd_invoice
  FROM client_cases c JOIN invoices i ON i.case_id = c.case_id
  LEFT JOIN case_attributes a ON a.case_id = c.case_id AND a.case_attribute_type_id = 560)"""

DATED = PARSED + f""",
dated_invoices AS (
  SELECT case_id, ref_number, client_ref_number, live_dpd, invoice_id, invoice_number, update_date,
         invoice_original_capital, invoice_actual_capital, codigo_titulo, dpd_invoice,
         {_read_dmy('competencia_raw')} AS competencia_description,
         {_read_dmy('vencimento_raw')} AS vencimento_original,
         {_repaired('vencimento_raw', 'competencia_raw')} AS vencimento_description
  FROM parsed_invoices)"""

DEDUPED = DATED + """,
ranked_titles AS (
  SELECT *, row_number() OVER (PARTITION BY case_id, lower(codigo_titulo)
                               ORDER BY dpd_invoice DESC NULLS LAST, invoice_id ASC,
                                        live_dpd DESC NULLS LAST) AS rn_titulo
  FROM dated_invoices WHERE codigo_titulo IS NOT NULL AND codigo_titulo <> ''),
deduped_invoices AS (
  SELECT * FROM ranked_titles WHERE rn_titulo = 1
  UNION ALL
  SELECT *, 1 AS rn_titulo FROM dated_invoices WHERE codigo_titulo IS NULL OR codigo_titulo = '')"""

AGED = DEDUPED + f""",
aged_invoices AS (
  SELECT case_id, ref_number, client_ref_number, invoice_id, invoice_number,
         CAST(sum(invoice_actual_capital) AS DECIMAL(18,2)) AS actual_capital_total,
         CAST(sum(invoice_original_capital) AS DECIMAL(18,2)) AS original_capital_total,
         CAST(sum(invoice_original_capital - invoice_actual_capital) AS DECIMAL(18,2)) AS valor_pago,
         CAST(sum(invoice_original_capital - invoice_actual_capital) AS DECIMAL(18,2)) AS valor_pago_invoice,
         CASE WHEN sum(invoice_actual_capital) = 0 THEN 'PAGO TOTAL'
              WHEN sum(invoice_actual_capital) < sum(invoice_original_capital) THEN 'PAGO PARCIAL'
              ELSE 'EM ABERTO' END AS status_pagamento,
         max(live_dpd) AS live_dpd, max(dpd_invoice) AS dpd_invoice,
         max(competencia_description) AS competencia, max(vencimento_original) AS vencimento_original,
         max(vencimento_description) AS data_vencimento, max(update_date) AS update_date,
         CAST(coalesce({AS_OF} - max(vencimento_description), max(dpd_invoice), max(live_dpd)) AS INTEGER)
           AS dpd_final,
         string_agg(codigo_titulo, ',' ORDER BY codigo_titulo) AS codigo_titulo,
         {_band(f'({AS_OF} - max(vencimento_description))')} AS fase
  FROM deduped_invoices
  GROUP BY case_id, ref_number, client_ref_number, invoice_id, invoice_number)"""

STAGES = AGED + f""",
promise_summary AS (
  SELECT case_id, max(promise_date) AS promise_date, max(promise_capital) AS promise_capital,
         max(contact_date) AS contact_date
  FROM promises WHERE client_id = {CLIENT} GROUP BY case_id),
active_rate_bands AS (
  SELECT dpd_on_payment_day_from, dpd_on_payment_day_to, commission_rate FROM rate_bands
  WHERE client_id = {CLIENT} AND {AS_OF} BETWEEN date_from AND date_to),
month_payments AS (
  SELECT p.case_id, p.payment_id, p.payment_date, p.payed_capital, p.payment_insert_date,
         p.payment_insert_time, p.pay_insert_filename, p.payment_insert_user
  FROM payments p
  WHERE p.case_id IN (SELECT case_id FROM client_cases)
    AND p.payment_date >= {MONTH_START} AND p.payment_date < {NEXT_MONTH}),
daily_paid_total AS (
  SELECT case_id, update_date AS update_dia, CAST(sum(valor_pago_invoice) AS DECIMAL(18,2)) AS valor_pago_total_dia
  FROM aged_invoices WHERE valor_pago_invoice > 0 GROUP BY case_id, update_date),
payment_ranks AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY case_id ORDER BY payment_date, payment_id) AS INTEGER) AS rn_pg
  FROM month_payments),
paid_invoice_ranks AS (
  SELECT invoice_id, case_id, invoice_number, update_date, valor_pago_invoice,
         CAST(row_number() OVER (PARTITION BY case_id ORDER BY invoice_number ASC NULLS FIRST, invoice_id)
              AS INTEGER) AS rn_inv
  FROM aged_invoices WHERE valor_pago_invoice > 0),
matched_payments AS (
  SELECT i.invoice_id, p.case_id, p.payment_id, p.payment_date, p.payed_capital, p.payment_insert_date,
         p.payment_insert_time, p.pay_insert_filename, p.payment_insert_user
  FROM payment_ranks p JOIN paid_invoice_ranks i ON i.case_id = p.case_id AND i.rn_inv = p.rn_pg),
reported_invoices AS (
  SELECT aged_invoices.*, matched_payments.* EXCLUDE (invoice_id, case_id)
  FROM aged_invoices LEFT JOIN matched_payments USING (invoice_id)
  WHERE valor_pago > 0 AND (payment_id IS NOT NULL OR date_trunc('month', update_date) = {MONTH_START})),
shared_payments AS (
  SELECT reported_invoices.*, payed_capital AS payed_capital_original,
         {_prorate('payed_capital', 'valor_pago_invoice', 'valor_pago_total_dia')} AS payed_capital_proporcional
  FROM reported_invoices
  LEFT JOIN (SELECT * RENAME (update_dia AS update_date) FROM daily_paid_total) USING (case_id, update_date)),
rated_payments AS (
  SELECT shared_payments.*, commission_rate,
         CAST(round(payed_capital_proporcional * commission_rate, 2) AS DECIMAL(18,2)) AS valor_comissao
  FROM shared_payments
  LEFT JOIN active_rate_bands ON dpd_final >= dpd_on_payment_day_from AND dpd_final <= dpd_on_payment_day_to),
commission_fact AS (
  SELECT {', '.join(FACT_COLUMNS)}
  FROM (SELECT *, {AS_OF} AS data_carga FROM rated_payments)
  LEFT JOIN promise_summary USING (case_id))"""


def _sum0(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS DECIMAL(18,2))"


SUMMARY_REPORT_SQL = "WITH " + STAGES.strip() + """,
rows AS (SELECT * FROM commission_fact WHERE valor_comissao IS NOT NULL),
bands AS (
  SELECT fase, count(*) AS qtd_invoices, CAST(sum(payed_capital_proporcional) AS DECIMAL(18,2)) AS valor_pago_total,
         arg_min(commission_rate, (case_id, invoice_number IS NOT NULL, coalesce(invoice_number, ''), invoice_id,
                                   commission_rate)) AS commission_rate,
         CAST(sum(valor_comissao) AS DECIMAL(18,2)) AS valor_comissao
  FROM rows GROUP BY fase)
SELECT * FROM bands
UNION ALL
SELECT 'TOTAL', count(*), """ + _sum0("payed_capital_proporcional") + """, CAST(NULL AS DECIMAL(9,4)),
       """ + _sum0("valor_comissao") + " FROM rows"


def _stage_query(ctes: str, name: str) -> str:
    return "WITH " + ctes.strip() + f"\nSELECT * FROM {name}"


def _over(ctes: str, extra: str, select: str) -> str:
    return "WITH " + ctes.strip() + (",\n" + extra.strip() if extra.strip() else "") + "\n" + select


CLIENT_CASES_SQL = _stage_query(PARSED, "client_cases")

PARSED_INVOICES_SQL = _stage_query(PARSED, "parsed_invoices")

DATED_INVOICES_SQL = _stage_query(DATED, "dated_invoices")

DEDUPED_INVOICES_SQL = _stage_query(DEDUPED, "deduped_invoices")

AGED_INVOICES_SQL = "WITH " + AGED.strip() + "\nSELECT * FROM aged_invoices"

PROMISE_SUMMARY_SQL = _stage_query(STAGES, "promise_summary")

ACTIVE_RATE_BANDS_SQL = _stage_query(STAGES, "active_rate_bands")

MONTH_PAYMENTS_SQL = _stage_query(STAGES, "month_payments")

DAILY_PAID_TOTAL_SQL = _stage_query(STAGES, "daily_paid_total")

MATCHED_PAYMENTS_SQL = _stage_query(STAGES, "matched_payments")

COMMISSION_ROWS_SQL = _stage_query(STAGES, "commission_fact")

PAYMENT_RANKS_SQL = (_over(STAGES, "", "SELECT case_id, payment_id, payment_date, payed_capital, rn_pg "
                                           "FROM payment_ranks"))

PAID_INVOICE_RANKS_SQL = (_over(STAGES, "", "SELECT invoice_id, case_id, invoice_number, update_date, rn_inv "
                                                "FROM paid_invoice_ranks"))

RUN_TOTALS_SQL = (_over(STAGES, "", f"SELECT '04/2026' AS month, count(*) AS fact_rows, "
                                        f"{_sum0('valor_comissao')} AS total_commission FROM commission_fact"))

PAID_BY_BAND_SQL = (_over(AGED, "", f"SELECT fase, count(*) AS invoices, {_sum0('valor_pago')} AS paid_total "
                                        f"FROM aged_invoices GROUP BY fase"))

PORTFOLIO_AGEING_SQL = (_over(AGED, "", f"SELECT fase, status_pagamento, count(*) AS invoices, "
                                            f"{_sum0('original_capital_total')} AS original_total, "
                                            f"{_sum0('actual_capital_total')} AS remaining_total, "
                                            f"{_sum0('valor_pago')} AS paid_total "
                                            f"FROM aged_invoices GROUP BY fase, status_pagamento"))

CASE_BALANCES_SQL = (_over(AGED, "", "SELECT case_id, count(*) AS invoices, "
                                         "CAST(sum(original_capital_total) AS DECIMAL(18,2)) AS original_total, "
                                         "CAST(sum(actual_capital_total) AS DECIMAL(18,2)) AS remaining_total, "
                                         "CAST(sum(valor_pago) AS DECIMAL(18,2)) AS paid_total, "
                                         "max(dpd_final) AS max_dpd FROM aged_invoices GROUP BY case_id"))

UNMATCHED_PAYMENTS_SQL = (_over(STAGES, "", """
        SELECT p.case_id, p.payment_id, p.payment_date, p.payed_capital, p.rn_pg FROM payment_ranks p
        WHERE p.rn_pg > coalesce((SELECT count(*) FROM paid_invoice_ranks i WHERE i.case_id = p.case_id), 0)"""))

UNMATCHED_PAID_INVOICES_SQL = (_over(STAGES, "", """
        SELECT i.invoice_id, i.case_id, i.invoice_number, i.update_date, i.valor_pago_invoice, i.rn_inv
        FROM paid_invoice_ranks i
        WHERE i.rn_inv > coalesce((SELECT count(*) FROM month_payments p WHERE p.case_id = i.case_id), 0)"""))

CASE_RECONCILIATION_SQL = (_over(STAGES, """
        parts AS (
          SELECT case_id, payed_capital AS received, NULL AS matched, NULL AS prorated, NULL AS commission
          FROM month_payments
          UNION ALL SELECT case_id, NULL, payed_capital, NULL, NULL FROM matched_payments
          UNION ALL SELECT case_id, NULL, NULL, payed_capital_proporcional, valor_comissao FROM commission_fact)""",
        f"SELECT case_id, {_sum0('received')} AS received, {_sum0('matched')} AS matched, "
        f"{_sum0('prorated')} AS prorated, {_sum0('commission')} AS commission FROM parts GROUP BY case_id"))


COMMISSION_BY_IMPORT_FILE_SQL = (_over(STAGES, "", f"""
        SELECT pay_insert_filename, payment_insert_user, count(*) AS fact_rows,
               {_sum0('payed_capital_proporcional')} AS paid, {_sum0('valor_comissao')} AS commission
        FROM commission_fact WHERE payment_id IS NOT NULL GROUP BY pay_insert_filename, payment_insert_user"""))

DAILY_COLLECTIONS_SQL = (_over(STAGES, "", f"""
        SELECT payment_date, count(*) AS payments, {_sum0('payed_capital')} AS amount,
               count(DISTINCT case_id) AS cases FROM month_payments GROUP BY payment_date"""))

TOP_COMMISSION_CASES_SQL = (_over(STAGES, """
        per_case AS (SELECT case_id, CAST(sum(valor_comissao) AS DECIMAL(18,2)) AS commission
                     FROM commission_fact GROUP BY case_id HAVING sum(valor_comissao) IS NOT NULL)""", """
        SELECT * FROM (
          SELECT CAST(row_number() OVER (ORDER BY commission DESC, case_id ASC) AS INTEGER) AS position,
                 case_id, commission FROM per_case) WHERE position <= 100"""))

PROMISE_FOLLOW_UP_SQL = (_over(STAGES, "", f"""
        SELECT s.case_id, s.promise_date, s.promise_capital, s.contact_date,
               (SELECT count(*) FROM month_payments p WHERE p.case_id = s.case_id) AS month_payments,
               CAST(coalesce((SELECT sum(payed_capital) FROM month_payments p WHERE p.case_id = s.case_id), 0)
                    AS DECIMAL(18,2)) AS paid_in_month
        FROM promise_summary s"""))

BAND_RATE_MISMATCHES_SQL = (_over(STAGES, """
        labelled AS (
          SELECT *, CASE WHEN regexp_extract(fase, '([0-9]+)%', 1) <> ''
                         THEN CAST(regexp_extract(fase, '([0-9]+)%', 1) AS INTEGER) END AS label_pct
          FROM commission_fact WHERE commission_rate IS NOT NULL)""", """
        SELECT invoice_id, fase, dpd_final, label_pct, commission_rate, valor_comissao FROM labelled
        WHERE label_pct IS NULL OR label_pct <> commission_rate * 100"""))

DPD_RATE_LOOKUP_SQL = (_over(STAGES, "", """
        SELECT b.invoice_id, b.dpd_final, cm.dpd_on_payment_day_from, cm.dpd_on_payment_day_to, cm.commission_rate
        FROM aged_invoices b LEFT JOIN active_rate_bands cm
          ON b.dpd_final BETWEEN cm.dpd_on_payment_day_from AND cm.dpd_on_payment_day_to"""))

DEDUP_LOSERS_SQL = (_over(DEDUPED, """
        winners AS (SELECT case_id AS w_case, lower(codigo_titulo) AS w_code, invoice_id AS kept_invoice_id
                    FROM ranked_titles WHERE rn_titulo = 1)""", """
        SELECT r.case_id, r.codigo_titulo, r.invoice_id, r.dpd_invoice, w.kept_invoice_id
        FROM ranked_titles r JOIN winners w ON w.w_case = r.case_id AND w.w_code = lower(r.codigo_titulo)
        WHERE r.rn_titulo > 1"""))

BROKEN_DEBTOR_LINKS_SQL = (_over(PARSED, "", """
        SELECT c.case_id, c.debtor_id,
               CASE WHEN c.debtor_id IS NULL THEN 'no debtor id'
                    WHEN d.debtor_id IS NULL THEN 'debtor missing' ELSE 'person missing' END AS reason
        FROM client_cases c LEFT JOIN debtors d ON d.debtor_id = c.debtor_id
        LEFT JOIN persons p ON p.persons_id = d.persons_id
        WHERE p.persons_id IS NULL"""))

MISSED_LATE_PAYMENTS_SQL = (_over(PARSED, "", """
        SELECT p.case_id, p.payment_id, p.payment_date, p.payment_insert_date, p.payed_capital,
               CAST(p.payment_insert_date - p.payment_date AS INTEGER) AS lag_days
        FROM payments p WHERE p.case_id IN (SELECT case_id FROM client_cases)
          AND date_trunc('month', p.payment_insert_date) > date_trunc('month', p.payment_date)"""))

_DESCRIPTION = "description"
_COMPETENCE_TEXT = _field(_DESCRIPTION, "Competencia:")
_DUE_TEXT = _field(_DESCRIPTION, "Vencimento:")
_DATE_TEXTS = f"(SELECT invoice_id, case_id, {_DESCRIPTION}, {_COMPETENCE_TEXT} AS c, {_DUE_TEXT} AS v FROM invoices) t"

TITLE_CODES_SQL = (f"SELECT invoice_id, {_code(_DESCRIPTION)} AS codigo_titulo FROM invoices")

DESCRIPTION_DATE_TEXTS_SQL = (f"SELECT invoice_id, {_COMPETENCE_TEXT} AS competencia_raw, {_DUE_TEXT} AS vencimento_raw FROM invoices")

DESCRIPTION_DPD_SQL = (f"SELECT invoice_id, {_dpd(_DESCRIPTION)} AS dpd_invoice FROM invoices")

CASE_LIVE_DPD_SQL = (f"SELECT case_id, case_attribute_value, {_int('case_attribute_value')} AS live_dpd "
                          f"FROM case_attributes WHERE case_attribute_type_id = 560")

DUE_DATE_REPAIR_SQL = (f"SELECT invoice_id, {_read_dmy('c')} AS competencia, {_read_dmy('v')} AS vencimento_original, "
                            f"{_repaired('v', 'c')} AS data_vencimento FROM {_DATE_TEXTS}")

AGEING_BANDS_SQL = (f"SELECT invoice_id, data_vencimento, CAST({AS_OF} - data_vencimento AS INTEGER) AS age_days, "
                         f"{_band(f'({AS_OF} - data_vencimento)')} AS fase "
                         f"FROM (SELECT invoice_id, {_repaired('v', 'c')} AS data_vencimento FROM {_DATE_TEXTS}) r")

TAX_ID_TYPES_SQL = ("SELECT persons_id, persons_born_number, CASE WHEN length(replace(replace(replace(replace("
                         "persons_born_number, '.', ''), '-', ''), '/', ''), ' ', '')) > 11 THEN 'CNPJ' ELSE 'CPF' END "
                         "AS documento_tipo FROM persons")

INVOICE_PAYMENT_STATUS_SQL = ("SELECT invoice_id, original_capital - actual_capital AS paid, "
                                   "CASE WHEN actual_capital = 0 THEN 'PAGO TOTAL' WHEN actual_capital < original_capital "
                                   "THEN 'PAGO PARCIAL' ELSE 'EM ABERTO' END AS status_pagamento FROM invoices")

CAPITAL_ANOMALIES_SQL = ("""
        SELECT * FROM (SELECT invoice_id, case_id, original_capital, actual_capital,
          CASE WHEN original_capital IS NULL THEN 'missing_original' WHEN actual_capital IS NULL THEN 'missing_actual'
               WHEN actual_capital < 0 THEN 'negative_remaining'
               WHEN actual_capital > original_capital THEN 'remaining_above_billed' END AS anomaly
          FROM invoices) WHERE anomaly IS NOT NULL""")

ATTRIBUTE_CONFLICTS_SQL = ("""
        SELECT case_id, count(*) AS attribute_rows, count(DISTINCT case_attribute_value) AS distinct_values
        FROM case_attributes WHERE case_attribute_type_id = 560 GROUP BY case_id HAVING count(*) >= 2""")

ORPHAN_PAYMENTS_SQL = ("""
        SELECT case_id, payment_id, payment_date, payed_capital, payment_insert_date FROM payments p
        WHERE NOT EXISTS (SELECT 1 FROM cases c WHERE c.case_id = p.case_id)""")

PROMISE_CLIENT_MISMATCH_SQL = ("""
        SELECT p.case_id, p.client_id, c.client_id AS case_client_id, p.promise_date, p.promise_capital, p.contact_date
        FROM promises p JOIN cases c ON c.case_id = p.case_id
        WHERE p.client_id IS NULL OR p.client_id <> c.client_id""")

REPEATED_PAYMENT_IDS_SQL = ("""
        SELECT payment_id, count(*) AS copies,
               count(DISTINCT (case_id, payment_id, payment_date, payed_capital, payment_insert_date,
                               payment_insert_time, pay_insert_filename, payment_insert_user)) = 1 AS identical
        FROM payments GROUP BY payment_id HAVING count(*) >= 2""")

MONTHLY_COLLECTIONS_SQL = (f"""
        SELECT c.client_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month, count(*) AS payments,
               {_sum0('p.payed_capital')} AS amount, count(DISTINCT p.case_id) AS cases
        FROM payments p JOIN cases c ON c.case_id = p.case_id WHERE p.payment_date IS NOT NULL
        GROUP BY c.client_id, date_trunc('month', p.payment_date)""")

CLIENTS_WITHOUT_RATES_SQL = (f"""
        SELECT client_id, count(*) AS cases FROM cases c
        WHERE NOT EXISTS (SELECT 1 FROM rate_bands b WHERE b.client_id = c.client_id
                          AND {AS_OF} BETWEEN b.date_from AND b.date_to)
        GROUP BY client_id""")

LOAD_SOURCES_SQL = (" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in ("cases", "invoices", "case_attributes", "debtors", "persons", "payments", "promises",
                  "rate_bands")))

DEBTOR_EXPOSURE_SQL = (f"""
        WITH owners AS (
          SELECT c.case_id, c.client_id,
                 replace(replace(replace(replace(p.persons_born_number, '.', ''), '-', ''), '/', ''), ' ', '') AS tax_id
          FROM cases c JOIN debtors d ON d.debtor_id = c.debtor_id JOIN persons p ON p.persons_id = d.persons_id),
        inv AS (SELECT DISTINCT invoice_id, case_id, actual_capital FROM invoices)
        SELECT o.tax_id, count(DISTINCT o.client_id) AS clients, count(DISTINCT o.case_id) AS cases,
               count(DISTINCT i.invoice_id) AS invoices, {_sum0('i.actual_capital')} AS open_capital
        FROM owners o LEFT JOIN inv i ON i.case_id = o.case_id
        WHERE o.tax_id IS NOT NULL AND o.tax_id <> '' GROUP BY o.tax_id""")

DESCRIPTION_PARSE_AUDIT_SQL = (f"""
        SELECT k.client_id, count(*) AS invoices,
               count(*) FILTER (WHERE {_code('t.description')} <> '') AS with_code,
               count({_read_dmy('t.c')}) AS with_competence, count({_read_dmy('t.v')}) AS with_due,
               count({_repaired('t.v', 't.c')}) AS with_repaired, count({_dpd('t.description')}) AS with_dpd
        FROM {_DATE_TEXTS} JOIN cases k ON k.case_id = t.case_id GROUP BY k.client_id""")


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL, from this module's ``<NAME>_SQL`` constants."""
    return {name: globals()[name.upper() + "_SQL"] for name in _QUERY_NAMES}


_QUERY_NAMES = (
    "client_cases",
    "parsed_invoices",
    "dated_invoices",
    "deduped_invoices",
    "aged_invoices",
    "promise_summary",
    "active_rate_bands",
    "month_payments",
    "daily_paid_total",
    "matched_payments",
    "payment_ranks",
    "paid_invoice_ranks",
    "summary_report",
    "run_totals",
    "paid_by_band",
    "portfolio_ageing",
    "case_balances",
    "unmatched_payments",
    "unmatched_paid_invoices",
    "case_reconciliation",
    "commission_by_import_file",
    "daily_collections",
    "top_commission_cases",
    "promise_follow_up",
    "band_rate_mismatches",
    "dpd_rate_lookup",
    "dedup_losers",
    "broken_debtor_links",
    "missed_late_payments",
    "title_codes",
    "description_date_texts",
    "description_dpd",
    "case_live_dpd",
    "due_date_repair",
    "ageing_bands",
    "tax_id_types",
    "invoice_payment_status",
    "capital_anomalies",
    "attribute_conflicts",
    "orphan_payments",
    "promise_client_mismatch",
    "repeated_payment_ids",
    "monthly_collections",
    "clients_without_rates",
    "load_sources",
    "debtor_exposure",
    "description_parse_audit",
)
