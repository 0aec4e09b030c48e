"""Reusable DataFrame operators.

None of them knows the commission job; each takes frames and column names.  They
are written so that a single hot key (one case holding a third of all rows) never
has to fit into one task.
"""

from arrearage.operators.dedup import dedup_losers, dedup_with_passthrough, keep_best
from arrearage.operators.lookup import attach_attribute, is_short, listed, splittable_join
from arrearage.operators.matching import positional_match
from arrearage.operators.numbering import number_within
from arrearage.operators.range_join import range_join
from arrearage.operators.sequences import carry_last, running_sum

__all__ = [
    "attach_attribute", "carry_last", "dedup_losers", "dedup_with_passthrough", "is_short",
    "keep_best", "listed", "number_within", "positional_match", "range_join", "running_sum", "splittable_join",
]
