"""Classification of invoices by payment and of debtors by tax id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearage.config import (DOC_COMPANY, DOC_PERSON, STATUS_OPEN, STATUS_PAID,
                              STATUS_PARTIAL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_status(remaining: Column | str, billed: Column | str) -> Column:
    """Fully paid when nothing remains, partly paid when less remains than was billed.

    The first rule that holds wins; negative remaining capital counts as partly paid,
    and a null on either side leaves the invoice open.
    """
    remaining, billed = _col(remaining), _col(billed)
    return (F.when(remaining == 0, STATUS_PAID)
            .when(remaining < billed, STATUS_PARTIAL)
            .otherwise(STATUS_OPEN))


def tax_id_digits(tax_id: Column | str) -> Column:
    """Tax id with dots, dashes, slashes and spaces removed."""
    return F.translate(_col(tax_id), ".-/ ", "")


def document_type(tax_id: Column | str) -> Column:
    """Company id when more than 11 characters remain after removing punctuation.

    Everything else, null and short ids included, counts as a person's id.  No
    checksum is verified.
    """
    return F.when(F.length(tax_id_digits(tax_id)) > 11, DOC_COMPANY).otherwise(DOC_PERSON)
