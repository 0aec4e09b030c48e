"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation alternates: at most one system turn, then pairs of a user's and an
assistant's turn, ``(s?(ua)+)?``.  Each conversation is aligned to every length of that
grammar by edit distance, and the cheapest edits are made.

All targets end alike, so one alignment table, filled from the last turn back, serves every
length.  A cell is left out of it once another with the same next letter costs less: that
incumbent can go on in the same ways.  The band that remains is a few cells wide however long
the conversation is.  The audit, one letter an edit, is then read off from the first turn on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Costs of the edits: keep (K) a turn, give it another role (R), delete it (D), insert an
# empty one (I).  A cut-off turn costs more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
# First letters of roles that may follow each other.
NEIGHBOURS = ("su", "ua", "au")
_BLANK, _DUPLICATE, _TRUNCATED = "blank", "duplicate", "truncated"


class Turn(NamedTuple):
    initial: str
    fault: str | None

    def cost(self, initial: str) -> int | None:
        """What it costs to use the turn where the target has ``initial``, if it may be used."""
        if self.fault in (_BLANK, _DUPLICATE) or (initial == "s" and self.initial != "s"):
            return None
        return (self.initial != initial) * REROLE + (self.fault == _TRUNCATED) * CUT_OFF


class Costs(NamedTuple):
    """The cheapest way through the turns left, by what the target goes on with."""

    end: int        # nothing
    user: int       # a user's turn
    assistant: int  # an assistant's turn
    start: int      # anything: no turn has been written yet

    def of(self, state: str) -> int:
        """``state`` is the last letter written, or empty."""
        return {"": self.start, "s": self.user, "u": self.assistant, "a": min(self.user, self.end)}[state]


AT_END = Costs(0, 2 * INSERT, INSERT, 0)


def costs_before(turn: Turn, after: Costs) -> Costs:
    """One more row of the table: the costs with ``turn`` put in front of the turns left."""
    end = DELETE + after.end
    user, assistant, start = DELETE + after.user, DELETE + after.assistant, DELETE + after.start
    if (cost := turn.cost("u")) is not None:
        user = min(user, cost + after.of("u"))
        assistant = min(assistant, turn.cost("a") + after.of("a"))
    if (cost := turn.cost("s")) is not None:
        start = min(start, cost + after.of("s"))
    assistant = min(assistant, INSERT + min(user, end))
    user = min(user, INSERT + assistant)
    return Costs(end, user, assistant, min(start, user, end))


def edits_at(turn: Turn | None, state: str, after: Costs) -> Iterator[tuple[str, str, int]]:
    """The edits up to and with ``turn``, or at the end: ``(edit, last letter written, cost)``.

    Among the cheapest, the first letter in alphabetical order is taken each time, so the
    whole audit is the least of its cost.
    """
    before = costs_before(turn, after) if turn else AT_END
    while turn or before.of(state):
        left = before.of(state)
        following = "a" if state == "u" else "u"
        if turn and DELETE + after.of(state) == left:
            yield "D", state, DELETE
            return
        if INSERT + before.of(following) == left:
            state = following
            yield "I", state, INSERT
            continue
        initial = "s" if not state and turn.initial == "s" and turn.cost("s") + after.of("s") == left else following
        yield "K" if turn.initial == initial else "R", initial, turn.cost(initial)
        return


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn, last ones first, the costs after it."""
    after = AT_END
    for batch in batches:
        rows = []
        for initial, fault, is_last in zip(*(batch[c].to_pylist() for c in ("initial", "fault", "is_last"))):
            after = AT_END if is_last else after
            rows.append(after)
            after = costs_before(Turn(initial, fault), after)
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(Costs._fields)
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *Costs._fields])


def _forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the rows, first ones first, into edits."""
    state, previous, place = "", "", 0
    for batch in batches:
        rows = []  # the turn at which an edit is made, the turn that it keeps, and the edit's own columns
        columns = (batch[c].to_pylist() for c in ("position", "initial", "fault", "is_last", "role", *Costs._fields))
        for at, (position, initial, fault, is_last, role, *after) in enumerate(zip(*columns)):
            if position == 1:
                state, previous, place = "", "", 0
            edits = [*edits_at(Turn(initial, fault), state, Costs(*after))]
            if is_last:
                edits += edits_at(None, edits[-1][1], AT_END)
            for edit, state, cost in edits:
                place += 1
                if edit == "I":
                    rows.append((at, None, place, edit, ROLES[state], None, cost, False))
                else:
                    rows.append((at, at, place, edit, ROLES[state] if edit == "R" else role, fault, cost,
                                 position > 1 and previous + initial not in NEIGHBOURS))
            previous = initial
        if rows:
            owners, kept, *own = zip(*rows)
            kept = pa.array(kept, pa.int64())
            places, edits, roles, faults, costs, illegal = map(pa.array, own, (
                pa.int64(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(owners)), places, edits, batch["turn"].take(kept), roles,
                 batch["text"].take(kept).fill_null(""), faults, costs, illegal],
                ["conv_id", "place", "edit", "turn", "role", "text", "fault", "cost", "illegal"])


def repair_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    Columns: ``conv_id``; ``place``, the edit's number in its conversation; ``edit`` (K, R, D
    or I); the ``turn``'s number, ``role`` and ``text`` after the edit, or as they were if it
    is deleted; the turn's ``fault`` (``blank``, ``duplicate`` of an earlier turn,
    ``truncated``: no closing mark at the end, or null); the edit's ``cost``; and ``illegal``,
    whether the turn may not follow the one before it.  The repaired conversation is all rows
    but the deleted ones.

    Turns are taken by number, nulls first, then by role and text.  A role counts by its first
    letter; a null role or text is an empty one, and rows without a ``conv_id`` are one
    conversation.  Blank turns and duplicates are always deleted.

    A conversation passes through one task in order, a batch at a time, so its length is not
    limited by memory.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = turns.select(F.col(id_column).alias("conv_id"), F.col(turn_column).alias("turn"),
                        F.coalesce(F.col(role_column), F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("position", F.row_number().over(in_order))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("position"))
    rows = rows.withColumns({"copy": copy, "turns": F.count("*").over(conversation)}).select(
        "conv_id", "turn", "role", "text", "position", F.substring("role", 1, 1).alias("initial"),
        (F.col("position") == F.col("turns")).alias("is_last"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), _BLANK).when(F.col("copy") > 1, _DUPLICATE)
         .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), _TRUNCATED).alias("fault"))
    costs = ", ".join(f"{name} long" for name in Costs._fields)
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    kinds = dict(rows.dtypes)
    return (rows.sortWithinPartitions("conv_id", F.desc("position")).mapInArrow(_backwards, f"{schema}, {costs}")
                .sortWithinPartitions("conv_id", "position")
                .mapInArrow(_forwards, f"conv_id {kinds['conv_id']}, place long, edit string, turn {kinds['turn']}, role string, "
                                       "text string, fault string, cost int, illegal boolean"))
