"""Exact money arithmetic for splitting payments and computing commission.

Amounts are ``decimal(18,2)``.  Splitting a payment multiplies before dividing and
rounds once, in whole cents, with halves away from zero, so no intermediate scale is
lost to Spark's decimal precision rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from arrearage.schemas import MONEY

_CENT = Decimal("0.01")
_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cents(amount: Column) -> Column:
    return (amount * 100).cast(_WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative whole decimals, exact at any magnitude.

    Subtracting the remainder first makes the decimal division exact, so Spark's
    six-digit quotient scale never rounds it.
    """
    exact = (a - a % b).cast(_WIDE)
    return (exact / b).cast(_WIDE)


def prorate(amount: Column | str, part: Column | str, total: Column | str) -> Column:
    """``amount x part / total`` rounded once to cents, halves away from zero.

    Computed in integer cents: with ``n = amount x part`` and ``d = total`` the result
    is ``sign(n d) x ((2|n| + |d|) div 2|d|)`` cents.  Null when any operand is null or
    the total is zero.
    """
    n = _cents(_col(amount)) * _cents(_col(part))
    d = _cents(_col(total))
    q = _floor_div((F.abs(n) * 2 + F.abs(d)).cast(_WIDE), (F.abs(d) * 2).cast(_WIDE))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed * F.lit(_CENT)).cast(MONEY))


def commission(prorated: Column | str, rate: Column | str) -> Column:
    """Prorated amount times rate, rounded to cents, halves away from zero."""
    return F.round(_col(prorated) * _col(rate), 2).cast(MONEY)
