"""Connected components of a link table, by alternating large and small stars.

Every round is two aggregations and two equi-joins over the links; a hub's links are
pre-aggregated before the shuffle and its join can be split, so no node's neighbours
are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearage.llm.stored import stored
from arrearage.operators import splittable_join


def _star(arcs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of its neighbourhood."""
    lowest = arcs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    out = splittable_join(arcs, lowest, ["a"], "inner")
    if larger_only:
        out = out.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = out.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node reachable.  Links of a node to itself and null
    ends are ignored; repeated links and either direction are fine.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            break
        seen = tuple(state)
        both = links.union(links.select("b", "a"))
        links = stored(_star(_star(both, larger_only=True), larger_only=False), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b"), F.col("b")).distinct())
