"""Benchmark passages in training documents, found by greedy string tiling.

A document and a benchmark item that share a run of ``TILE_WORDS`` words are compared: the
longest run of words that both have is marked as a tile, then the longest that touches no
tile, and so on down to ``TILE_WORDS``.  Runs are looked up by Karp-Rabin hashes.  The
share of the item's words that tiles cover tells a leak, in whatever order its passages
appear.

The benchmark is read in blocks of bounded size, and each block meets all documents; the
documents are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearage.llm.words import PUNCTUATION, Words, blocks, kept_rows, run_hashes, text_bytes

TILE_WORDS = 5
LEAST_COVERAGE = 0.5
BLOCK_CHARACTERS = 32_000_000


def _free_runs(words: np.ndarray, taken: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``size`` words that touch no tile."""
    covered = np.concatenate([[0], np.cumsum(taken)])
    starts = np.flatnonzero(covered[size:] == covered[:-size]) if len(words) >= size else np.empty(0, np.int64)
    return starts, run_hashes(words, size)[starts]


def tiles(item: np.ndarray, document: np.ndarray, least: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """``(first word in the item, first word in the document, words)`` of each tile."""
    in_item, in_document = np.zeros(len(item), dtype=bool), np.zeros(len(document), dtype=bool)
    found = []
    longest = min(len(item), len(document))
    while longest >= least:
        low, high = least - 1, longest  # a common run of `low` words exists, or low is least - 1
        while low < high:
            middle = (low + high + 1) // 2
            shared = np.isin(_free_runs(item, in_item, middle)[1], _free_runs(document, in_document, middle)[1]).any()
            low, high = (middle, high) if shared else (low, middle - 1)
        longest = low
        if longest < least:
            break
        starts, hashes = _free_runs(document, in_document, longest)
        places: dict[int, list[int]] = {}
        for start, value in zip(starts[::-1].tolist(), hashes[::-1].tolist(), strict=True):
            places.setdefault(value, []).append(start)
        for start, value in zip(*(x.tolist() for x in _free_runs(item, in_item, longest)), strict=True):
            there = places.get(value, [])
            while there and in_document[there[-1] : there[-1] + longest].any():
                there.pop()
            if there and not in_item[start : start + longest].any():
                at = there.pop()
                in_item[start : start + longest] = in_document[at : at + longest] = True
                found.append((start, at, longest))
    return found


class _Items:
    """A block of benchmark items, indexed by their runs of ``TILE_WORDS`` words."""

    def __init__(self, ids: list[int | None], texts: pa.Array) -> None:
        words = Words(*text_bytes(texts), PUNCTUATION)
        self.ids = ids
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        seeds = [np.unique(run_hashes(w, TILE_WORDS)) for w in self.words]
        seeds_all = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(seeds_all, kind="stable")
        self.seeds = seeds_all[order]
        self.owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]

    def leaks(self, column: pa.Array, least: float) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
        """``(row, item, coverage, tiles)`` of the rows that hold ``least`` of an item or more."""
        data, offsets = text_bytes(column)
        for first, last in blocks(offsets):
            words = Words(data, offsets[first : last + 1], PUNCTUATION)
            runs = run_hashes(words.hashes, TILE_WORDS)
            begin, end = np.searchsorted(self.seeds, runs, "left"), np.searchsorted(self.seeds, runs, "right")
            hits = np.flatnonzero(end > begin)
            rows = np.searchsorted(words.bounds, hits, "right") - 1
            pairs = {(row, item) for row, a, b in zip(rows.tolist(), begin[hits], end[hits], strict=True)
                     for item in self.owners[a:b].tolist()}
            for row, item in sorted(pairs):
                document = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                found = tiles(self.words[item], document)
                coverage = sum(tile[2] for tile in found) / len(self.words[item])
                if coverage >= least:
                    yield first + row, item, coverage, found


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[_Items]:
    """The items in blocks of about ``BLOCK_CHARACTERS``, one at a time."""
    items = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where(
        F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / BLOCK_CHARACTERS))
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).toArrow()
        yield _Items(part["id"].to_pylist(), part["text"])


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """One row for each document and item of which it holds ``least_coverage`` or more.

    Columns: ``doc_id``, ``item_id``, ``coverage``, ``item_words``, and ``tiles`` (first
    word in the item and in the document, and words).  Case and punctuation don't count.
    Null or empty texts match nothing, nor do items of fewer than ``TILE_WORDS`` words,
    which can't be told from chance.  Repeated rows are reported once each.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = ("doc_id long, item_id long, coverage double, item_words int, "
              "tiles array<struct<item_word:int,doc_word:int,words:int>>")
    kinds = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), (
        "item_words", pa.int32()), ("tiles", pa.list_(pa.struct([(n, pa.int32()) for n in ("item_word", "doc_word", "words")])))])
    found = []
    for block in _blocks(benchmark, item_column, item_text_column):
        items = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(items.value.leaks(batch["text"], least_coverage))
                yield pa.RecordBatch.from_pylist([{
                    "doc_id": batch["doc_id"][row].as_py(), "item_id": items.value.ids[item], "coverage": coverage,
                    "item_words": len(items.value.words[item]),
                    "tiles": [dict(zip(("item_word", "doc_word", "words"), tile, strict=True)) for tile in found]}
                    for row, item, coverage, found in leaks], schema=kinds)

        found.append(rows.mapInArrow(run, schema))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE,
                  text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text") -> DataFrame:
    """``documents`` without the rows that :func:`find_leaks` would report."""
    for block in _blocks(benchmark, item_column, item_text_column):
        items = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[[leak[0] for leak in items.value.leaks(batch[text_column], least_coverage)]] = False
                yield from kept_rows(batch, keep, text_column)

        documents = documents.mapInArrow(run, documents.schema)
    return documents
