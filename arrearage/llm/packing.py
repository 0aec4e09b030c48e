"""Packing of documents into training sequences of several context sizes.

Every task packs its own part of the table, a pool of documents at a time:

1. What a document has beyond the largest context is cut into full windows.  The rest is
   routed to the smallest context size (tier) that holds it.
2. From the largest tier down, each document opens a window of its tier.  The gap behind
   it is filled from shorter tiers, with whole documents while they fit and then with the
   beginning of one more, whose rest stays in the pool.
3. What is left at the end of a task closes with ever smaller powers of two, so no
   sequence needs padding.
4. Windows are dealt to step groups, largest first and always to the lightest, so that
   groups hold about the same number of tokens and the same mix of sizes.

No rows are shuffled, and a task holds one pool in memory.
"""

from __future__ import annotations

import heapq
import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearage.llm.tokens import WordTokenizer

TIERS = (4096, 2048, 1024, 512)
POOL_TOKENS = 4_000_000
STEP_TOKENS = 65_536

Piece = tuple[int, int, int]  # tokens, document's place in the pool, first token
SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context", pa.int32()), ("step_group", pa.int64())])


@lru_cache(maxsize=1)
def _word_tokenizer(model: str) -> WordTokenizer:
    """The tokenizer, with the words it knows, for all tasks of a Python worker."""
    return WordTokenizer(model)


def fill_windows(lengths: list[int], tiers: tuple[int, ...], last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of documents with these token counts, and the pieces left over.

    The length of every window is one of ``tiers``; with ``last``, smaller powers of two
    follow and nothing is left over.
    """
    windows: list[list[Piece]] = []
    pool: list[Piece] = []
    for place, length in enumerate(lengths):
        full = length - length % tiers[0]
        windows += [[(tiers[0], place, start)] for start in range(0, full, tiers[0])]
        if length > full:
            pool.append((length - full, place, full))
    pool.sort()
    waiting = sum(piece[0] for piece in pool)
    sizes = list(tiers)
    while last and sizes[-1] > 1:
        sizes.append(sizes[-1] // 2)
    for at, size in enumerate(sizes):
        shorter = sizes[at + 1] if at + 1 < len(sizes) else 0
        # The smallest regular tier and the closing ones take whatever there is.
        while waiting >= size and (size <= tiers[-1] or pool[-1][0] > shorter):
            window, gap = [], size
            while gap:
                fits = bisect_right(pool, (gap, len(lengths), 0))
                if fits:
                    piece = pool.pop(fits - 1)
                else:
                    length, place, start = pool.pop(0)
                    piece = (gap, place, start)
                    insort(pool, (length - gap, place, start + gap))
                window.append(piece)
                gap -= piece[0]
            windows.append(window)
            waiting -= size
    return windows, pool


def step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each window, such that groups hold about ``step_tokens`` tokens each."""
    groups = [(0, group) for group in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, group = groups[0]
        heapq.heapreplace(groups, (tokens + sizes[at], group))
        out[at] = group
    return out


class _Packer:
    """The state of one task: documents not packed yet, and numbers given so far."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int) -> None:
        self.tiers, self.step_tokens = tiers, step_tokens
        self.next_sequence = self.next_group = TaskContext.get().partitionId() << 33
        self.docs: list[tuple[int | None, bytes, int, int]] = []  # id, ids left, their start, all tokens
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, ids, 0, len(ids) // 4))
        self.tokens += len(ids) // 4

    def flush(self, last: bool) -> pa.RecordBatch:
        windows, left = fill_windows([len(ids) // 4 for _, ids, _, _ in self.docs], self.tiers, last)
        sizes = [sum(piece[0] for piece in window) for window in windows]
        groups = step_groups(sizes, self.step_tokens)
        rows = []
        for window, size, group in zip(windows, sizes, groups, strict=True):
            offset = 0
            for length, place, start in window:
                doc_id, ids, before, total = self.docs[place]
                rows.append((doc_id, before + start, length, ids[4 * start : 4 * (start + length)], total,
                             self.next_sequence, offset, size, self.next_group + group))
                offset += length
            self.next_sequence += 1
        self.next_group += max(groups, default=-1) + 1
        self.docs = [(doc_id, ids[4 * start : 4 * (start + length)], before + start, total)
                     for length, place, start in left for doc_id, ids, before, total in [self.docs[place]]]
        self.tokens = sum(piece[0] for piece in left)
        columns = list(zip(*rows, strict=True)) or [()] * len(SCHEMA)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA, strict=True)], schema=SCHEMA)


def pack_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2,
                   tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents in their sequences.

    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, ``context`` (the sequence's length) and ``step_group``.

    ``tokenizer`` is a file of a BPE tokenizer that drops white space, by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.  ``end_id`` follows
    every document, so a null or empty text is a document of one token.  ``tiers`` are
    powers of two from the largest down.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokenizer(model.value)
        packer = _Packer(tiers, step_tokens)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                packer.add(doc_id, words.encode(text.as_py() or "") + end)
                if packer.tokens >= POOL_TOKENS:
                    yield packer.flush(last=False)
        yield packer.flush(last=True)

    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
              "offset long, context int, step_group long")
    return documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).alias("text")).mapInArrow(run, schema)
