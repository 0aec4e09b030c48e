"""Field extraction from free-text invoice descriptions.

A description is a set of ``Label: value`` lines written by the import, with LF or
CRLF line ends.  Labels are matched in any letter case and may sit mid-line.  A
missing label, a missing value or malformed text yields null rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearage.config import TITLE_CODE_LABELS


def _quoted(label: str) -> str:
    """``label`` as a literal inside a Java regular expression."""
    return "\\Q" + label + "\\E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_code(text: Column | str, labels: tuple[str, ...] = TITLE_CODE_LABELS) -> Column:
    """Title (bill) code: the rest of the line after the first preferred label.

    The first label of ``labels`` found anywhere in the text wins, even when a later
    label comes first in the text or its value is blank.  The value runs to the next
    CR, LF or the end of the text, with surrounding spaces removed; a blank value stays
    ``''``.  No label, or a null text, gives null.
    """
    text = _col(text)
    result: Column | None = None
    for label in reversed(labels):
        pattern = "(?i)" + _quoted(label)
        value = F.trim(F.regexp_extract(text, pattern + "([^\\r\\n]*)", 1))
        found = text.rlike(pattern)
        result = F.when(found, value) if result is None else F.when(found, value).otherwise(result)
    return result


def labelled_field(text: Column | str, label: str, width: int = 50) -> Column:
    """Up to ``width`` characters after the first ``label``, cut at CR or LF, trimmed.

    Null when the label is missing, the text is null or nothing but spaces follows.
    """
    text = _col(text)
    raw = F.regexp_extract(text, "(?i)" + _quoted(label) + "([^\\r\\n]{0," + str(width) + "})", 1)
    return F.nullif(F.trim(raw), F.lit(""))


def written_dpd(text: Column | str, label: str = "DPD:", window: int = 20) -> Column:
    """Signed days-past-due figure written after ``label``.

    Looks at the ``window`` characters after the first label, skips leading spaces and
    takes the leading run of digits and ``-``.  The run must be one optionally negative
    integer that fits 32 bits; anything else is null.
    """
    text = _col(text)
    after = F.regexp_extract(text, "(?is)" + _quoted(label) + "(.{0," + str(window) + "})", 1)
    run = F.regexp_extract(after, "^ *([0-9-]*)", 1)
    return F.when(run.rlike("^-?[0-9]+$"), run.try_cast("int"))


def safe_int(value: Column | str) -> Column:
    """Text to a 32-bit integer after removing surrounding spaces; null when it is not one."""
    trimmed = F.trim(_col(value))
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast("int"))
