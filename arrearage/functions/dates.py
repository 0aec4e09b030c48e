"""Dates written in descriptions, their day-month repair and invoice ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearage.config import AGEING_BANDS, band_label, month_start, next_month_start

# Day and month of one or two digits, a four-digit year, separated by dots.
DMY_SHAPE = "^[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(text: Column | str) -> Column:
    """``d.m.yyyy`` text to a date; null unless it names a real calendar date."""
    text = _col(text)
    return F.when(text.rlike(DMY_SHAPE), F.try_to_date(text, "d.M.yyyy"))


def swap_day_month(text: Column | str) -> Column:
    """Characters 4-5, 1-2 and 7-10 of the text joined by dots; null stays null."""
    text = _col(text)
    return F.concat(F.substring(text, 4, 2), F.lit("."), F.substring(text, 1, 2), F.lit("."),
                    F.substring(text, 7, 4))


def _month_differs(due: Column, competence: Column) -> Column:
    return due.isNotNull() & (F.substring(due, 4, 2) != F.substring(competence, 4, 2))


def repair_due_date(due: Column | str, competence: Column | str) -> Column:
    """Due date repaired for day-month swaps made on import.

    With a competence text whose month characters (4-5) differ from the due text's,
    the due text is read swapped, otherwise as written.  When that gives no date, the
    competence text is read swapped.  Without a competence text the due text is read
    as written.  The swap is made whenever the months differ, whether or not it helps.
    """
    due, competence = _col(due), _col(competence)
    chosen = (F.when(competence.isNull(), parse_dmy(due))
              .when(_month_differs(due, competence), parse_dmy(swap_day_month(due)))
              .otherwise(parse_dmy(due)))
    return F.coalesce(chosen, parse_dmy(swap_day_month(competence)))


def due_date_source(due: Column | str, competence: Column | str) -> Column:
    """Which rule of ``repair_due_date`` produced the date.

    ``'as_written'``, ``'swapped'``, ``'fallback'`` (competence swapped) or ``'none'``.
    """
    due, competence = _col(due), _col(competence)
    swapped = competence.isNotNull() & _month_differs(due, competence)
    chosen = F.when(swapped, parse_dmy(swap_day_month(due))).otherwise(parse_dmy(due))
    return (F.when(chosen.isNotNull(), F.when(swapped, "swapped").otherwise("as_written"))
            .when(parse_dmy(swap_day_month(competence)).isNotNull(), "fallback")
            .otherwise("none"))


def in_month(day: Column | str, as_of: dt.date) -> Column:
    """True for dates in the calendar month of ``as_of``, days after it included.

    Written as a closed-open range of literals so that both bounds reach the scan as
    pushed filters.
    """
    day = _col(day)
    return (day >= F.lit(month_start(as_of))) & (day < F.lit(next_month_start(as_of)))


def to_day(stamp: Column | str) -> Column:
    """A timestamp's calendar day."""
    return _col(stamp).cast("date")


def days_past_due(due: Column | str, written_dpd: Column | str, live_dpd: Column | str,
                  as_of: dt.date) -> Column:
    """Best days past due: from the repaired due date to ``as_of``, else the DPD written
    in the description, else the case's live DPD."""
    return F.coalesce(age_days(due, as_of), _col(written_dpd), _col(live_dpd))


def age_days(due: Column | str, as_of: dt.date) -> Column:
    """Days from the due date to ``as_of``; null without a due date."""
    return F.datediff(F.lit(as_of), _col(due))


def ageing_band_sql(days: str, bands=AGEING_BANDS) -> str:
    """The ageing band label of column ``days`` as one SQL ``CASE`` expression."""
    whens = " ".join(f"WHEN `{days}` BETWEEN {first} AND {last} THEN '{band_label(letter, first, last, pct)}'"
                     for letter, first, last, pct in bands)
    return f"CASE {whens} ELSE '' END"


def ageing_band(days: Column | str, bands=AGEING_BANDS) -> Column:
    """Band label of an age in days; ``''`` for null ages or ages outside every band."""
    if isinstance(days, str):
        return F.expr(ageing_band_sql(days, bands))
    days = _col(days)
    result: Column | None = None
    for letter, first, last, percent in bands:
        hit = days.between(first, last)
        label = F.lit(band_label(letter, first, last, percent))
        result = F.when(hit, label) if result is None else result.when(hit, label)
    return result.otherwise(F.lit(""))
