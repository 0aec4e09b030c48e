"""Repairs of made-up conversations against trying every row of edits."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

from arrearage.llm.conversations import repair_turns


def sound(initials):
    return re.fullmatch("(s?(ua)+)?", initials) is not None


def prefix_of_sound(initials):
    return re.fullmatch("s?(ua)*u?", initials) is not None


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        cut = not blank and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?"
        out.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """``(cost, audit)``, the least of all rows of edits that make the turns sound."""
    faults = faults_of(turns)

    @lru_cache(None)
    def best(at, written, inserted):
        options = [(0, "")] if at == len(turns) and sound(written) else []
        steps = [("I", x, 5, at, inserted + 1) for x in "ua"] if inserted < 3 else []
        if at < len(turns):
            steps.append(("D", "", 2, at + 1, 0))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                steps += [("K", turns[at][0][:1] or " ", more, at + 1, 0), *(("R", x, 1 + more, at + 1, 0) for x in "ua")]
        for edit, letter, cost, then, count in steps:
            if prefix_of_sound(written + letter):
                rest = best(then, written + letter, count)
                if rest:
                    options.append((cost + rest[0], edit + rest[1]))
        return min(options, default=None)

    return best(0, "", 0)


def check(df, conversations):
    found = defaultdict(list)
    for row in df.collect():
        found[row.conv_id].append(row)
    assert set(found) == set(conversations)
    for conv_id, turns in conversations.items():
        rows = sorted(found[conv_id], key=lambda r: r.place)
        assert [r.place for r in rows] == [*range(1, len(rows) + 1)]
        assert (sum(r.cost for r in rows), "".join(r.edit for r in rows)) == cheapest(tuple(turns)), turns
        assert [r.fault for r in rows if r.edit != "I"] == faults_of(turns)
        assert sound("".join(r.role[0] for r in rows if r.edit != "D"))
        pairs = zip([t[0][:1] for t in turns], [t[0][:1] for t in turns[1:]])
        assert sum(r.illegal for r in rows) == sum(a + b not in ("su", "ua", "au") for a, b in pairs)
        texts = iter(t for _, t in turns)
        assert all(r.text == ("" if r.edit == "I" else next(texts)) for r in rows)


def test_edits_are_the_cheapest(spark, rng):
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", "Well then."]
    conversations = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(texts) if rng.random() < 0.4
                          else f"Turn {t}.") for t in range(rng.randrange(1, 8))] for i in range(400)}
    rows = [(i, t, role, text) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    df = repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    check(df, conversations)
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_long_conversation_crosses_batches(spark, rng):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        turns = [(rng.choice(["user", "assistant"]), f"Turn {t}" + rng.choice([".", ".", ""])) for t in range(3000)]
        rows = repair_turns(spark.createDataFrame([(1, t, *x) for t, x in enumerate(turns)],
                                                  "conv_id long, turn int, role string, text string")).collect()
    finally:
        spark.conf.set(size, before)
    kept = [r for r in sorted(rows, key=lambda r: r.place) if r.edit != "D"]
    assert sound("".join(r.role[0] for r in kept)) and len(rows) - sum(r.edit == "I" for r in rows) == 3000


def test_odd_rows(spark):
    rows = [(1, None, None, None, 1), (1, None, "user", "Hi.", 1), (1, None, "user", "Hi.", 1), (None, 3, "assistant", "So.", 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    found = [(r.conv_id, r.edit, r.role, r.text) for r in repair_turns(df).orderBy("conv_id", "place").collect()]
    assert found == [(None, "D", "assistant", "So."), (1, "D", "", ""), (1, "D", "user", "Hi."), (1, "D", "user", "Hi.")]
    assert repair_turns(df.limit(0)).count() == 0
