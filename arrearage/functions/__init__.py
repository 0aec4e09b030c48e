"""Column expressions built only from Spark's built-in functions.

Every function takes and returns ``Column`` objects, so it runs inside whole-stage
code generation and can be used in ``select``, ``withColumn`` or ``where`` on any
frame, batch or streaming.
"""

from arrearage.functions.classify import document_type, payment_status, tax_id_digits
from arrearage.functions.dates import (
    age_days,
    ageing_band,
    days_past_due,
    due_date_source,
    in_month,
    parse_dmy,
    repair_due_date,
    swap_day_month,
    to_day,
)
from arrearage.functions.money import commission, prorate
from arrearage.functions.text import labelled_field, safe_int, title_code, written_dpd

__all__ = [
    "age_days", "days_past_due", "to_day",
    "ageing_band", "commission", "document_type", "due_date_source", "in_month",
    "labelled_field", "parse_dmy", "payment_status", "prorate", "repair_due_date",
    "safe_int", "swap_day_month", "tax_id_digits", "title_code", "written_dpd",
]
