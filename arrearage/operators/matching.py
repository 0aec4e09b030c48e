"""Pairing rows of two frames by position when they share no key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from arrearage.operators.numbering import number_within


def positional_match(left: DataFrame, right: DataFrame, key: str,
                     left_order: Sequence[Column], right_order: Sequence[Column],
                     left_rank: str, right_rank: str,
                     left_bound: int | None = None,
                     right_bound: int | None = None) -> DataFrame:
    """Pair the n-th row of each ``key`` group on the left with the n-th on the right.

    Rows are numbered within their group on each side, then equi-joined on
    ``(key, number)``.  Surplus rows on either side produce nothing, and each row is
    used at most once.  Both rank columns are kept in the result.  The bounds are those of
    ``number_within``.
    """
    lnum = number_within(left, [key], left_order, left_rank, bound=left_bound)
    rnum = number_within(right, [key], right_order, right_rank, bound=right_bound)
    return lnum.join(rnum, (lnum[key] == rnum[key]) & (lnum[left_rank] == rnum[right_rank])) \
               .drop(rnum[key])
