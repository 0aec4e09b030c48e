"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say only that a document is toxic, not where.  A sentence's probability is a
logistic function of its words; a document is toxic unless all its sentences are clean
(noisy-or), and the weights are fitted to the documents' labels through that formula.
Afterwards the same weights point out the sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearage.llm.words import PUNCTUATION, Words, blocks, kept_rows, text_bytes

MOST_TOXIC = 6_000
MOST_CLEAN = 12_000

# Besides whole words, their beginnings count: endings vary.  In bytes.
_PREFIXES = (4, 5, 6, 7)
# Bias of a model that has learned nothing: every sentence is clean.
NO_EVIDENCE = -30.0
# Features are numbered by their hash, so that counting them takes bounded memory.
SLOTS = 1 << 22
_SENTENCE_ENDS = np.zeros(256, dtype=bool)
_SENTENCE_ENDS[[ord(c) for c in ".!?\n"]] = True


def _logistic(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Sentences:
    """Features of the sentences of some texts; a sentence without words doesn't count."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.words = words = Words(data, offsets, PUNCTUATION)
        kinds = [words.hashes, *(words.prefixes(n) + np.uint64(n) for n in _PREFIXES)]
        self.features = (np.stack(kinds, axis=1) % np.uint64(SLOTS)).astype(np.int64)
        row = np.searchsorted(words.bounds, np.arange(len(words.hashes)), "right") - 1
        ended = np.cumsum(_SENTENCE_ENDS[words.data])[words.starts] if len(words.starts) else words.starts
        opens = np.ones(len(row), dtype=bool)
        opens[1:] = (row[1:] != row[:-1]) | (ended[1:] != ended[:-1])
        self.first_words = np.flatnonzero(opens)
        self.of_word = np.cumsum(opens) - 1
        self.rows = row[self.first_words]


class ToxicityModel:
    """Weights of word hashes, with a bias for every sentence."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.features, self.weights, self.bias = features, weights, bias

    def sentence_scores(self, sentences: Sentences) -> np.ndarray:
        """Probability that each sentence is toxic."""
        flat = sentences.features.ravel()
        if not len(self.features) or not len(flat):
            return np.full(len(sentences.rows), _logistic(self.bias))
        at = np.minimum(np.searchsorted(self.features, flat), len(self.features) - 1)
        weights = np.where(self.features[at] == flat, self.weights[at], 0).reshape(sentences.features.shape).sum(axis=1)
        return _logistic(self.bias + np.bincount(sentences.of_word, weights, minlength=len(sentences.rows)))


def noisy_or(scores: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Probability for each of ``count`` documents that any of its sentences is toxic."""
    clean = np.bincount(rows, np.log1p(-np.minimum(scores, 1 - 1e-12)), minlength=count)
    return -np.expm1(clean)


def _telling_features(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray) -> np.ndarray:
    """Features clearly more frequent in toxic documents than in clean ones, or less."""
    data, offsets = text_bytes(texts)
    documents, bad = np.zeros(SLOTS, dtype=np.int32), np.zeros(SLOTS, dtype=np.int32)
    for first, last in blocks(offsets):
        part = Sentences(data, offsets[first : last + 1])
        flat = part.features.ravel()
        row = np.repeat(part.rows[part.of_word], part.features.shape[1])
        once = np.unique(flat + SLOTS * row, return_index=True)[1]
        for counts, of in ((documents, once), (bad, once[toxic[first + row[once]] == 1])):
            slots, found = np.unique(flat[of], return_counts=True)
            counts[slots] += found
    all_bad, all_clean = toxic.sum(), len(toxic) - toxic.sum()
    frequent = np.flatnonzero(documents >= 3)
    documents, bad = documents[frequent], bad[frequent]
    share = documents / len(toxic)
    spread = np.sqrt(share * (1 - share) * (1 / all_bad + 1 / all_clean)) + 1e-12
    difference = bad / all_bad - (documents - bad) / all_clean
    return frequent[np.abs(difference / spread) >= 3]


def fit(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray, rounds: int = 300, rate: float = 0.1,
        penalty: float = 1e-4) -> ToxicityModel:
    """Fit the weights to labelled texts by gradient descent (Adam).

    Labels of one kind only, or texts without telling words, give a model that calls
    nothing toxic.
    """
    known = _telling_features(texts, toxic) if 0 < toxic.sum() < len(toxic) else np.empty(0, np.int64)
    values = np.append(np.zeros(len(known)), -6.0)  # the last is the bias
    if not len(known):
        return ToxicityModel(known, values[:-1], NO_EVIDENCE)
    data, offsets = text_bytes(texts)
    place = np.full(SLOTS, len(known))  # other features share a weight that stays 0
    place[known] = np.arange(len(known))
    # A word occurs many times, so its features are added up once per step, not per occurrence.
    row_of, of_sentence, words, features, count = [], [], [], [], 0
    for first, last in blocks(offsets):
        part = Sentences(data, offsets[first : last + 1])
        at = place[part.features]
        telling = np.flatnonzero((at < len(known)).any(axis=1))
        once, index = np.unique(part.words.hashes[telling], return_index=True)
        row_of.append(part.rows + first)
        of_sentence.append(part.of_word[telling] + count)
        words.append(part.words.hashes[telling])
        features.append((once, at[telling[index]]))
        count += len(part.rows)
    rows, sentence = np.concatenate(row_of), np.concatenate(of_sentence)
    kinds, index = np.unique(np.concatenate([once for once, _ in features]), return_index=True)
    feature = np.concatenate([of_kind for _, of_kind in features])[index]
    word = np.searchsorted(kinds, np.concatenate(words))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        by_kind = np.append(values[:-1], 0.0)[feature].sum(axis=1)
        score = _logistic(values[-1] + np.bincount(sentence, by_kind[word], minlength=count))
        document = np.clip(noisy_or(score, rows, len(toxic)), 1e-9, 1)
        # The loss by a sentence's logit: its score times what the document's label says.
        pull = np.where(toxic == 1, (document - 1) / document, 1.0)[rows] * score
        by_kind = np.bincount(word, pull[sentence], minlength=len(kinds))
        slope = np.bincount(feature.ravel(), np.repeat(by_kind, feature.shape[1]), minlength=len(known) + 1)
        slope[-1] = pull.sum()
        slope /= len(toxic)
        slope[:-1] += penalty * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(known, values[:-1], float(values[-1]))


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on at most ``MOST_TOXIC`` toxic and ``MOST_CLEAN`` clean labelled documents.

    The sample is taken by a hash of the id.  ``usable`` is a condition on the labels' id;
    labels that are null or have no document are passed over, and a document that any row
    calls toxic is toxic.
    """
    known = labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("toxic")).where(
        "labelled is not null and toxic is not null")
    if usable is not None:
        known = known.where(usable)
    by_hash = F.xxhash64("labelled")
    toxic = known.where("toxic = 1").distinct().orderBy(by_hash).limit(MOST_TOXIC)
    clean = known.where("toxic = 0").join(F.broadcast(toxic), "labelled", "left_anti").distinct().orderBy(by_hash)
    sample = toxic.unionByName(clean.limit(MOST_CLEAN))
    rows = documents.select(F.col(id_column).alias("labelled"), F.col(text_column).alias("text")).join(
        F.broadcast(sample), "labelled").select("text", "toxic")

    def learn(table: pa.Table) -> pa.Table:
        model = fit(table["text"], table["toxic"].to_numpy())
        return pa.table({"feature": np.append(model.features, -1), "weight": np.append(model.weights, model.bias)})

    # The sample is bounded, so one task can hold it; the driver gets the weights only.
    learned = rows.groupBy(F.lit(0).alias("all")).applyInArrow(learn, "feature long, weight double").toArrow()
    if not len(learned):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), NO_EVIDENCE)
    features, weights = learned["feature"].to_numpy(), learned["weight"].to_numpy()
    return ToxicityModel(features[:-1], weights[:-1], float(weights[-1]))


def _text_scores(model: ToxicityModel, column: pa.Array) -> Iterator[tuple[int, int, Sentences, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for first, last in blocks(offsets):
        sentences = Sentences(data, offsets[first : last + 1])
        scores = model.sentence_scores(sentences)
        yield first, last, sentences, scores, noisy_or(scores, sentences.rows, last - first)


def score_toxicity(documents: DataFrame, model: ToxicityModel, least: float = 0.5, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``(doc_id, score, sentences)`` for every row of ``documents``.

    ``score`` is the probability that the document is toxic; a null text, or one without
    words, scores 0.  ``sentences`` lists the text and score of each sentence that reaches
    ``least`` itself.  Repeated rows and null ids are scored like any others.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    found = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part, scores, documents_scores in _text_scores(shared.value, batch["text"]):
                bad: list[list[dict]] = [[] for _ in range(last - first)]
                for i in np.flatnonzero(scores >= least).tolist():
                    a = part.first_words[i]
                    b = part.first_words[i + 1] if i + 1 < len(part.first_words) else len(part.words.starts)
                    text = part.words.data[part.words.starts[a] : part.words.ends[b - 1]].tobytes().decode("utf-8", "replace")
                    bad[part.rows[i]].append({"text": text, "score": float(scores[i])})
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(documents_scores), pa.array(bad, found)],
                    ["doc_id", "score", "sentences"])

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, score double, sentences array<struct<text:string,score:double>>")


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """``documents`` without the rows whose score is ``least`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [part[-1] for part in _text_scores(shared.value, batch[text_column])]
            yield from kept_rows(batch, np.concatenate([*scores, np.empty(0)]) < least, text_column)

    return documents.mapInArrow(run, documents.schema)
