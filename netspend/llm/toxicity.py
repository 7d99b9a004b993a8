"""Toxic documents by multiple-instance learning.

Labels exist for documents only, but a document is toxic because of some of its
sentences. A sentence is toxic with the probability that a logistic model gives
its words; a document is toxic if any sentence is (noisy-or). The word weights
are fitted to the document labels through that formula, so the same model
then points at the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netspend.llm.common import free_memory, slices

#: Bounds of the sample that the model is fitted on: labelled documents, and characters in all of them.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 8_000, 40_000_000
#: Words and word beginnings in the model, and in how many documents each occurs at least.
FEATURES = 4_000
MIN_DOCUMENTS = 5
STEMS = (4, 5, 6)
STEPS = 200
#: Sentences that a step of the fit looks at together.
BLOCK_SENTENCES = 50_000
CACHED_WORDS = 300_000
#: Text that is judged at once.
TEXT_BYTES = 1 << 20

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """The word itself and its beginnings, so that inflected forms share weight."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def word_weights(self) -> dict[str, float]:
        """Looks up the summed weight of a word's features, for whole corpora."""
        weights = self.weights

        class Lookup(dict):
            def __missing__(self, word: str) -> float:
                value = sum(weights.get(f, 0.0) for f in _features(word))
                if len(self) < CACHED_WORDS:
                    self[word] = value
                return value
        return Lookup()


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``,
    ``text``). A fixed pseudo-random sample of whole documents is used, short and
    long ones alike; it ends early where their texts exceed the bound. Rows with a NULL are
    left out; each row that repeats a doc_id counts. Without any toxic example every score is near 0."""
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(*order).limit(SAMPLE_DOCUMENTS)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").withColumn(
        "before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(F.col("before") < SAMPLE_CHARS)
    rows = sample.select("text", F.col("toxic").cast("double").alias("toxic")).toArrow()
    return _fit(rows["text"], rows["toxic"].to_numpy())


@dataclass
class _Sample:
    """Words of all sentences as numbers, in order, with the words in each
    sentence and the sentences in each document."""
    words: list[str]
    tokens: np.ndarray
    per_sentence: np.ndarray
    per_document: np.ndarray


def _numbered(texts: pa.ChunkedArray) -> _Sample:
    numbers: dict[str, int] = {}
    tokens, per_sentence, per_document = array("i"), array("i"), array("i")
    for text in texts:
        sentences = SENTENCE.findall(text.as_py().lower())
        per_document.append(len(sentences))
        for sentence in sentences:
            words = WORD.findall(sentence)
            per_sentence.append(len(words))
            tokens.extend([numbers.setdefault(w, len(numbers)) for w in words])
    return _Sample(list(numbers), *(np.array(x, np.int32) for x in (tokens, per_sentence, per_document)))


def _fit(texts: pa.ChunkedArray, toxic: np.ndarray) -> ToxicityModel:
    if not toxic.any():
        return ToxicityModel({}, -20.0)
    sample = _numbered(texts)
    names: dict[str, int] = {}
    features: list[list[int]] = [[] for _ in sample.words]
    for i in sorted(range(len(features)), key=sample.words.__getitem__):
        features[i] = [names.setdefault(f, len(names)) for f in _features(sample.words[i])]
    sentence_ends = np.concatenate([[0], np.cumsum(sample.per_sentence)])
    document_ends = np.concatenate([[0], np.cumsum(sample.per_document)])
    bounds = sentence_ends[document_ends]
    inside, hits = np.zeros(len(names)), np.zeros(len(names))
    for a, b, label in zip(bounds, bounds[1:], toxic):
        held = list({f for w in set(sample.tokens[a:b].tolist()) for f in features[w]})
        inside[held] += 1
        hits[held] += label
    rate = toxic.mean()
    surprise = np.where(inside >= MIN_DOCUMENTS, np.abs(hits - rate * inside) / np.sqrt(inside * rate + 1e-9), 0)
    kept = np.argsort(-surprise, kind="stable")[:FEATURES]
    kept = kept[surprise[kept] > 0]
    column = np.full(len(names), -1)
    column[kept] = np.arange(len(kept))

    # pairs of a word that has any feature in the model, numbered anew, and the feature
    pairs = [(w, column[f]) for w, own in enumerate(features) for f in own if column[f] >= 0]
    used, word = np.unique([w for w, _ in pairs], return_inverse=True)
    feature = np.array([f for _, f in pairs], int)
    new = np.full(len(features), -1, np.int32)
    new[used.astype(int)] = np.arange(len(used))
    del features, pairs
    n_documents, n_sentences = len(sample.per_document), len(sample.per_sentence)
    of_doc = np.repeat(np.arange(n_documents), sample.per_document)
    blocks = []
    for a in range(0, n_sentences, BLOCK_SENTENCES):
        b = min(a + BLOCK_SENTENCES, n_sentences)
        tokens = new[sample.tokens[sentence_ends[a]:sentence_ends[b]]]
        sentence = np.repeat(np.arange(b - a, dtype=np.int32), sample.per_sentence[a:b])
        blocks.append((a, b, tokens[tokens >= 0], sentence[tokens >= 0]))
    del sample

    theta, bias = np.zeros(len(kept)), np.log(rate / max(1, n_sentences / n_documents))
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    z = np.empty(n_sentences)
    for step in range(1, STEPS + 1):
        weight = np.bincount(word, theta[feature], len(used))
        for a, b, tokens, sentence in blocks:
            z[a:b] = bias + np.bincount(sentence, weight[tokens], b - a)
        clean = np.exp(-np.bincount(of_doc, np.logaddexp(0, z), n_documents))
        pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        slope = pull[of_doc] / (1 + np.exp(-np.clip(z, -30, 30)))
        by_word = np.zeros(len(used))
        for a, b, tokens, sentence in blocks:
            by_word += np.bincount(tokens, slope[a:b][sentence], len(used))
        slope = np.append(np.bincount(feature, by_word[word], len(kept)) - 0.3 * theta, slope.sum()) / n_documents
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        theta, bias = theta + move[:-1], bias + move[-1]
    weights = {name: float(theta[column[i]]) for name, i in names.items() if column[i] >= 0}
    return ToxicityModel(weights, float(bias))


def _judge(texts: pa.Array, weight: Callable[[str], float], bias: float) -> tuple[list[float], list[list[dict]]]:
    """The score and the offending sentences of each text."""
    scores, offending = [], []
    for text in texts.to_pylist():
        text = text or ""
        spans = [m.span() for m in SENTENCE.finditer(text)]
        z = np.array([bias + sum(map(weight, WORD.findall(text[a:b].lower()))) for a, b in spans])
        scores.append(float(1 - np.exp(-np.logaddexp(0, z).sum())))
        offending.append([{"start": spans[i][0], "end": spans[i][1], "score": float(1 / (1 + np.exp(-z[i])))}
                          for i in np.flatnonzero(z >= 0)])
    return scores, offending


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``offending``: start, end and score
    of the sentences that are toxic more likely than not. Other columns of
    ``docs`` are ignored. NULL and empty texts have no sentences and score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value.word_weights().__getitem__, shared.value.bias
        for batch in slices(batches, 1, TEXT_BYTES):
            scores, offending = _judge(batch.column(1), weight, bias)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                              pa.array(offending, spans)], ["doc_id", "score", "offending"])
        del weight
        free_memory()

    return docs.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value.word_weights().__getitem__, shared.value.bias
        for batch in slices(batches, text, TEXT_BYTES):
            scores, _ = _judge(batch.column(text), weight, bias)
            yield batch.filter(pa.array(np.array(scores) < threshold))
        del weight
        free_memory()

    return docs.mapInArrow(clean, docs.schema)
