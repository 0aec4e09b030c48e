"""Ranked search for terms, exact, with bit-sliced Bloom signatures.

Every document has a Bloom signature of its terms, and a block of documents keeps the
signatures turned on their side: one slice per bit, holding that bit of every document.  The
slices of a query's terms, combined, show which documents may hold each term.  Signatures
never miss a term but may show one too many, so the weights added up are upper bounds of the
scores.  Only documents whose bound reaches the k-th best score so far are scored exactly.

A signature also holds a term's frequency class, which keeps the bounds close.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries sent to every task at once.
QUERY_BLOCK = 4096
# Documents in a block, fewer for long ones: a block holds at most about BLOCK_TERMS terms.
BLOCK_DOCUMENTS, BLOCK_TERMS = 1024, 1 << 20
BITS_PER_TERM = 16
# A term's frequency classes begin here.
CLASSES = np.array([1, 2, 3, 5, 9], np.int64)

# Letters and digits make terms, and so does every byte of a character beyond ASCII.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, A to Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def saturation(frequency, length_part):
    """What a term adds per unit of weight, in millionths."""
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * length_part)


@dataclass(frozen=True)
class Collection:
    """Documents with terms, all their terms, and the documents that hold each query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_part(self, terms: int) -> int:
        return 25 + 75 * terms * self.documents // self.terms


@dataclass
class Document:
    doc_id: int
    length_part: int
    counts: Counter


def _bits(hashes: np.ndarray, classes: np.ndarray, width: int) -> np.ndarray:
    """Three signature bits for each term's hash and frequency class."""
    mixed = (hashes.astype(np.uint64) + classes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    return np.stack([(mixed >> np.uint64(shift)) % np.uint64(width) for shift in (0, 20, 40)]).astype(np.int64)


class SignatureBlock:
    """Documents of about equal size, with the slices of their signatures."""

    def __init__(self, documents: list[Document]) -> None:
        self.documents = documents
        sizes = [len(d.counts) for d in documents]
        width = BITS_PER_TERM * max(sizes)
        hashes = np.fromiter((hash(t) for d in documents for t in d.counts), np.int64, sum(sizes))
        counts = np.fromiter((n for d in documents for n in d.counts.values()), np.int64, sum(sizes))
        owner = np.repeat(np.arange(len(documents)), sizes)
        bits = np.zeros((width, len(documents)), bool)
        for number, begin in enumerate(CLASSES):
            held = counts >= begin
            bits[_bits(hashes[held], np.full(held.sum(), number), width), owner[held]] = True
        self.slices = np.packbits(bits, axis=1)
        most = np.maximum.reduceat(counts, np.cumsum([0, *sizes[:-1]]))
        length_parts = np.array([d.length_part for d in documents], np.int64)
        # Row c: what a term adds at most whose first c classes are in the signature.
        last = [np.minimum(most, end - 1) for end in CLASSES[1:]] + [most]
        self.most = np.stack([np.zeros(len(documents), np.int64), *(saturation(n, length_parts) for n in last)]).astype(float)

    def additions(self, hashes: np.ndarray) -> np.ndarray:
        """For each term and document, an upper bound of what the term adds per weight."""
        count = len(self.documents)
        held = np.full((len(hashes), self.slices.shape[1]), 0xFF, np.uint8)
        classes = np.zeros((len(hashes), count), np.uint8)
        for number in range(len(CLASSES)):
            first, second, third = _bits(hashes, np.full(len(hashes), number), len(self.slices))
            held &= self.slices[first] & self.slices[second] & self.slices[third]
            classes += np.unpackbits(held, axis=1, count=count)
        return self.most[classes, np.arange(count)]


@dataclass
class Query:
    """A query's distinct terms with their weights, repeats included, and its best so far."""

    number: int
    terms: list[bytes]
    places: np.ndarray
    weights: np.ndarray
    best: list[tuple[int, int]] = field(default_factory=list)  # a heap of (score, -doc_id)

    def score(self, document: Document) -> int:
        return sum(weight * saturation(document.counts[term], document.length_part)
                   for term, weight in zip(self.terms, self.weights.tolist()) if term in document.counts)

    def search(self, block: SignatureBlock, additions: np.ndarray, k: int) -> None:
        """Score the block's documents from the highest bound down, while one may still enter."""
        bounds = self.weights @ additions[self.places]
        least = self.best[0][0] if len(self.best) == k else 1
        possible = np.flatnonzero(bounds >= least)
        for at in possible[np.argsort(-bounds[possible])].tolist():
            if len(self.best) == k and bounds[at] < self.best[0][0]:
                break
            document = block.documents[at]
            found = (self.score(document), -document.doc_id)
            if found[0] > 0:
                if len(self.best) < k:
                    heappush(self.best, found)
                else:
                    heappushpop(self.best, found)


class Searcher:
    """One task's search: documents gather in blocks by size, queries keep their best."""

    def __init__(self, queries: list[Counter], collection: Collection, k: int) -> None:
        vocabulary = {term: place for place, term in enumerate(dict.fromkeys(t for q in queries for t in q))}
        self.hashes = np.fromiter(map(hash, vocabulary), np.int64, len(vocabulary))
        weights = {term: collection.weight(term) for term in vocabulary}
        self.queries = [Query(number, list(q), np.array([vocabulary[t] for t in q], np.int64),
                              np.array([weights[t] * n for t, n in q.items()], np.int64)) for number, q in enumerate(queries) if q]
        self.collection, self.k = collection, k
        self.waiting: dict[int, list[Document]] = {}

    def add(self, doc_id: int, text: bytes | None) -> None:
        counts = Counter(terms_of(text))
        if counts:
            size = len(counts).bit_length()
            block = self.waiting.setdefault(size, [])
            block.append(Document(doc_id, self.collection.length_part(counts.total()), counts))
            if len(block) >= BLOCK_DOCUMENTS or len(block) << size >= BLOCK_TERMS:
                self.search(self.waiting.pop(size))

    def search(self, documents: list[Document]) -> None:
        block = SignatureBlock(documents)
        additions = block.additions(self.hashes)
        for query in self.queries:
            query.search(block, additions, self.k)

    def finish(self) -> list[tuple[int, int, int]]:
        """``(query, doc_id, score)`` of every query's best."""
        while self.waiting:
            self.search(self.waiting.popitem()[1])
        return [(q.number, -doc_id, score) for q in self.queries for score, doc_id in q.best]


def _collection(documents: DataFrame, wanted: list[bytes]) -> Collection:
    """Count documents, terms and the holders of each wanted term over all texts."""
    shared = documents.sparkSession.sparkContext.broadcast(frozenset(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, count, total = Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                count += bool(terms)
                total += len(terms)
                holding.update(shared.value.intersection(terms))
        rows = [(None, count, total), *((term, n, 0) for term, n in holding.items())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))],
                                         ["term", "documents", "terms"])

    counted = documents.select("text").mapInArrow(run, "term binary, documents long, terms long")
    sums = {None if r.term is None else bytes(r.term): r for r in
            counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()}
    every = sums.pop(None, None)
    return Collection(every.documents if every else 0, every.terms if every else 0, {t: r.documents for t, r in sums.items()})


def search_terms(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                 query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each query's ``k`` best documents with a score above 0.

    A term weighs more the fewer documents hold it.  What it adds grows with its frequency in
    the document, less and less, and shrinks with the document's length.  All arithmetic is in
    integers, so scores are the same on every machine; equal scores go to the smaller id.

    Texts are read whole.  Rows without an id take no part; null texts and texts without
    terms are never found.  A repeated document counts, and may be found, each time it
    appears.  Equal rows of ``queries`` are one query.  Queries go out in blocks of about
    ``QUERY_BLOCK``, so only a bounded number is sent to the tasks at once.
    """
    spark = documents.sparkSession
    rows = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_column).alias("item_id"), F.col(query_text_column).cast("binary").alias("text")).distinct()
    kind = dict(asked.dtypes)["item_id"]
    found = spark.createDataFrame([], f"item_id {kind}, query long, doc_id long, score long")
    blocks = -(-asked.count() // QUERY_BLOCK)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        counted = [Counter(terms_of(r.text and bytes(r.text))) for r in part]
        shared = spark.sparkContext.broadcast((counted, _collection(rows, [t for q in counted for t in q])))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(*shared.value, k)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    searcher.add(doc_id, text.as_py())
            best = searcher.finish()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*best) if best else ((), (), ()))],
                                             ["query", "doc_id", "score"])

        names = spark.createDataFrame([(number, r.item_id) for number, r in enumerate(part)], f"query long, item_id {kind}")
        best = rows.mapInArrow(run, "query long, doc_id long, score long").join(F.broadcast(names), "query")
        found = found.union(best.select("item_id", (F.col("query") * blocks + block).alias("query"), "doc_id", "score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
