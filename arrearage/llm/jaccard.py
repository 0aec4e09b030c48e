"""Similarity join of documents on their sets of word shingles.

Documents whose sets overlap enough are linked; linked documents form components.

1. One scan hashes every text to its set of shingles.  Equal sets collapse into one.
2. Similar sets share a key, and sets that share a key are put in one candidate group.
   From ``EXACT_PERCENT`` on, the hash range is cut into more parts than two similar sets
   can have differences, so they agree on a whole part, and each part's content is a key.
   Below, parts would be too small to tell sets apart: each set gets ``BANDS`` keys, every
   one made of several of its ``PICKS`` minimum hashes, which a similar pair may miss.
3. Inside a group an R-tree over group counts finds the pairs whose counts allow the
   overlap, and these are compared exactly.  A group too large for one task is cut into
   parts, and every two parts meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearage.llm.components import components
from arrearage.llm.count_tree import linked_pairs
from arrearage.llm.stored import stored
from arrearage.llm.words import blocks, mix, shingle_sets, text_bytes, word_hashes

PICKS = 128
BANDS = 80
PART_SHINGLES = 2_000_000
EXACT_PERCENT = 90
# Parts with fewer shingles are keys only where a set has many of them.
LEAST_SHINGLES = 3
# The largest set of each size class.
_TOPS = np.unique(np.ceil(1.25 ** np.arange(96)).astype(np.int64))

_SEEDS = mix(np.arange(1, PICKS + 1, dtype=np.uint64))
_ODD = mix(_SEEDS) | np.uint64(1)


def _bands(percent: int) -> np.ndarray:
    """For every key, which minimum hashes it is made of: so many that a pair at the
    threshold agrees on a given key about once in four times."""
    rows = max(1, round(math.log(0.25) / math.log(min(percent, 99) / 100)))
    rng = np.random.default_rng(2024)
    return np.stack([rng.permutation(PICKS)[: min(rows, 24)] for _ in range(BANDS)])


def _keys(sets: list[np.ndarray], bands: np.ndarray) -> np.ndarray:
    """``BANDS`` keys for each of the sets, none of which may be empty."""
    sizes = np.array([len(s) for s in sets])
    every, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    least = np.stack([np.minimum.reduceat((every ^ seed) * odd, starts) for seed, odd in zip(_SEEDS, _ODD, strict=True)])
    keys = np.zeros((len(sets), len(bands)), dtype=np.uint64)
    for i, picks in enumerate(bands):
        keys[:, i] = mix((least[picks] * _ODD[: len(picks), None]).sum(axis=0, dtype=np.uint64) + np.uint64(i))
    return keys


def _part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set, of which every similar but unequal set shares one.

    Both sets of a pair are cut as the larger one's size class says, so a set has keys for
    each class that a similar set can be in.  With ``spare`` parts more than needed, a pair
    agrees on ``spare + 1`` parts; if all those are small, both sets have so many small ones.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    first, last = np.searchsorted(_TOPS, [len(shingles), len(shingles) * 100 // percent])
    out = [np.empty(0, np.uint64)]
    for size_class in range(first, last + 1):
        differences = int(2 * _TOPS[size_class] * (100 - percent) // (100 + percent))
        if not differences:
            continue
        spare = differences // 12
        parts = np.arange(differences + 1 + spare, dtype=np.uint64)
        cuts = np.searchsorted(shingles, parts[1:] * np.uint64((1 << 64) // len(parts)))
        bounds = np.concatenate([[0], cuts, [len(shingles)]])
        keys = mix(np.diff(sums[bounds]) + mix(parts + np.uint64(size_class << 32)))
        small = np.diff(bounds) < LEAST_SHINGLES
        out.append(keys[~small] if np.count_nonzero(small) <= spare else keys)
    return np.concatenate(out)


def _profiles(size: int, percent: int):
    bands = _bands(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for first, last in blocks(offsets, 1 << 19):
                sets = list(shingle_sets(*word_hashes(data, offsets[first : last + 1]), size))
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [np.empty(0, np.uint64)] * len(sets)
                if percent >= EXACT_PERCENT:
                    keys = [_part_keys(s, percent) for s in sets]
                elif full:
                    for i, found in zip(full, _keys([sets[i] for i in full], bands), strict=True):
                        keys[i] = found
                counts = np.array([len(s) for s in sets], dtype=np.int64)
                ends = np.cumsum([len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([
                    batch["row"].slice(first, last - first),
                    batch["doc_id"].slice(first, last - first),
                    pa.array(counts),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                             pa.array(np.concatenate(keys).view(np.int64))),
                ], ["row", "doc_id", "n_shingles", "sum_a", "sum_b", "keys"])

    return run


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, row, hub)``: within a batch every row of a key is linked to the key's first
    row, and only that one goes on to the shuffle with its key."""
    for batch in batches:
        rows = np.repeat(batch["row"].to_numpy(), np.diff(batch["keys"].offsets.to_numpy()))
        keys = batch["keys"].flatten().to_numpy()
        order = np.lexsort((rows, keys))
        keys, rows = keys[order], rows[order]
        opens = np.ones(len(keys), dtype=bool)
        opens[1:] = keys[1:] != keys[:-1]
        hubs = rows[np.flatnonzero(opens)][np.cumsum(opens) - 1] if len(keys) else rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, mask=~opens), pa.array(rows), pa.array(hubs)], ["key", "row", "hub"])


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """``(node, component)``: sets that keys connect, directly or through others."""
    points = sets.select("row", "keys").mapInArrow(_stars, "key long, row long, hub long")
    local = points.where("key is null and row <> hub").select(F.col("row").alias("a"), F.col("hub").alias("b"))
    by_key = Window.partitionBy("key").orderBy("row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("row").over(by_key)
    across = (points.where("key is not null").select("row", first.alias("hub")).where("row <> hub")
              .select(F.col("row").alias("a"), F.col("hub").alias("b")))
    return components(local.union(across))


def _compare(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        sets = [s for first, last in blocks(offsets)
                for s in shingle_sets(*word_hashes(data, offsets[first : last + 1]), size)]
        rows = table["row"].to_numpy()
        pairs = np.array(linked_pairs(sets, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": rows[pairs[:, 0]], "b": rows[pairs[:, 1]]})

    return run


def similar_documents(documents: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text", row_column: str | None = None) -> DataFrame:
    """``(row, doc_id, n_shingles, component_id, first_row)`` for every row of ``documents``.

    Two documents are linked when ``100 * |intersection| >= percent * |union|`` of their
    shingle sets.  ``component_id`` is the smallest id reachable by links, itself
    included.  ``row`` numbers the rows, also where ids repeat, and ``first_row`` is the
    smallest of the component, so the rows equal to theirs hold one document of each.

    To join the result with ``documents`` row by row, pass a stored table and name its
    column of distinct row numbers in ``row_column``.  Numbers made in a scan depend on how
    it is split, which can differ from one scan to the next, so without that column the
    rows are numbered and stored here first.

    A null or blank text has no shingles and keeps its own id; a text of fewer words than
    a shingle has one, its whole sequence.  Repeated rows are documents of their own.  A
    null id counts only where its component has no other.  Extra columns are ignored.
    """
    row = F.monotonically_increasing_id() if row_column is None else F.col(row_column)
    source = documents.select(row.alias("row"), F.col(id_column).cast("long").alias("doc_id"),
                              F.col(text_column).alias("text"))
    if row_column is None:
        source = stored(source, "numbered")
    profiles = stored(source.mapInArrow(
        _profiles(shingle_words, percent),
        "row long, doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>"), "shingles")
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = profiles.where("n_shingles > 0").groupBy(*same).agg(
        F.min("row").alias("row"), F.min("doc_id").alias("least_id"), F.first("keys").alias("keys"))

    groups = _candidate_groups(sets)
    members = groups.join(sets.select(F.col("row").alias("node"), "n_shingles"), "node")
    parts = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != F.col("own")))
    tasks = (members.select("node", "component").join(parts, "component").withColumn("own", own)
             .select("node", "component", "own", F.explode(meets).alias("other"))
             .select("node", "component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")))
    links = (source.select("row", "text").join(tasks, F.col("row") == F.col("node"))
             .select("component", "p", "q", "row", "text")
             .groupBy("component", "p", "q").applyInArrow(_compare(shingle_words, percent), "a long, b long"))

    linked = components(links)
    least = (linked.join(sets.select(F.col("row").alias("node"), "least_id"), "node")
             .groupBy("component").agg(F.min("least_id").alias("component_id")))
    known = linked.join(least, "component").select(F.col("node").alias("row"), "component", "component_id")
    classes = sets.select(*same, "row", "least_id").join(known, "row", "left").select(
        *same, F.coalesce("component", "row").alias("first_row"), F.coalesce("component_id", "least_id").alias("component_id"))
    return profiles.select("row", "doc_id", *same).join(classes, same, "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("first_row", "row").alias("first_row"))
