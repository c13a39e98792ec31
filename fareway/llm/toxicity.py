"""Toxicity classifier: a small convolutional network over hashed word embeddings, trained in numpy.

A word's vector is the sum of three hashed embeddings: its beginnings of four and five bytes and the
whole word, so that inflected forms share what they have learned. Filters one, two and three words wide
run over the text, each keeps its highest value, and a logistic layer turns those into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.training import is_held_out, labelled_texts, text_bytes
from fareway.llm.words import LETTERS_AND_DIGITS, hash_words
from fareway.sources.tables import read_table

#: Labelled documents a fit reads at most (about 7 KB each on the driver).
TRAINING_ROWS = 10_000
TOXIC_SCORE = 0.5
BUCKETS = 2**17
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8

_BEGINNINGS = (4, 5)


def word_buckets(text: bytes) -> np.ndarray:
    """Embedding rows of each word of a text: of its beginnings and of the whole word."""
    return (hash_words(text, LETTERS_AND_DIGITS, _BEGINNINGS)[1] % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # buckets x size
    filters: list[np.ndarray]  # per width: width x size x filters
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str | None, float] = field(default_factory=dict)  # by language

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest value of every filter over one text, and the word where it stands."""
        best = np.full(len(self.bias), -np.inf, dtype=np.float32)
        where = np.zeros(len(self.bias), dtype=np.int64)
        pad = max(WIDTHS) - 1
        for first in range(0, max(len(words), 1), 50_000):  # an empty text is one word of zeros
            part = words[first : first + 50_000 + pad]
            vectors = np.zeros((max(len(part), 1) + pad, SIZE), dtype=np.float32)
            for rows in np.ascontiguousarray(part.T, dtype=np.int64):
                vectors[: len(part)] += self.embeddings.take(rows, axis=0)
            n = len(part) or 1
            for i, bank in enumerate(self.filters):
                taps = bank.transpose(0, 2, 1) @ vectors.T  # one row a filter, so that maxima run along memory
                value = taps[0, :, :n]
                for k in range(1, len(bank)):
                    value = value + taps[k, :, k : k + n]
                at = value.argmax(axis=1)
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                top = value[np.arange(FILTERS), at]
                where[own] = np.where(top > best[own], at + first, where[own])
                best[own] = np.maximum(best[own], top)
        return best, where

    def predict(self, words: np.ndarray) -> float:
        active = np.maximum(self.pooled(words)[0] + self.bias, 0)
        return float(1 / (1 + np.exp(-(active @ self.output + self.intercept))))


def fit_network(
    texts: list[np.ndarray], labels: np.ndarray, passes: int = 6, batch: int = 32, rate: float = 0.05
) -> ToxicityModel:
    """Adagrad on the logistic loss; only the words that won a filter's maximum get a gradient."""
    random = np.random.default_rng(11)
    count = FILTERS * len(WIDTHS)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = ToxicityModel(
        random.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32),
        [random.normal(0, 0.4, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(count, np.float32),
        np.full(count, 0.3, np.float32),
        float(np.log(share / (1 - share))),
    )
    if not 0 < labels.sum() < len(labels):
        model.output[:] = 0
        return model
    parts = [model.embeddings, *model.filters, model.bias, model.output]
    seen = [np.full(p.shape, 1e-3, np.float32) for p in parts]
    for _ in range(passes):
        order = random.permutation(len(texts))
        for first in range(0, len(order), batch):
            slopes = [None, *(np.zeros_like(p) for p in parts[1:])]
            some = [texts[i] for i in order[first : first + batch]]
            best, where = (np.array(x) for x in zip(*map(model.pooled, some)))
            active = np.maximum(best + model.bias, 0)
            error = 1 / (1 + np.exp(-(active @ model.output + model.intercept))) - labels[order[first : first + batch]]
            slopes[-1] += error @ active
            back = (error[:, None] * model.output * (active > 0)).astype(np.float32)
            slopes[-2] += back.sum(axis=0)
            touched, pushes = [], []
            for bank, width in enumerate(WIDTHS):
                own = slice(bank * FILTERS, (bank + 1) * FILTERS)
                for k in range(width):
                    at = where[:, own] + k
                    text, column = np.nonzero((back[:, own] != 0) & (at < np.array([[len(t)] for t in some])))
                    if len(text):
                        words = np.array([some[t][i] for t, i in zip(text, at[text, column])])
                        push = back[text, column + own.start][:, None]
                        np.add.at(slopes[1 + bank][k].T, column, push * model.embeddings[words].sum(axis=1))
                        touched.append(words)
                        pushes.append(push * model.filters[bank][k].T[column])
            if touched:
                rows, at = np.unique(np.concatenate(touched), return_inverse=True)
                push = np.zeros((len(rows), SIZE), np.float32)
                np.add.at(push, at.ravel(), np.repeat(np.concatenate(pushes), len(_BEGINNINGS) + 1, axis=0))
                seen[0][rows] += push**2
                model.embeddings[rows] -= rate * push / np.sqrt(seen[0][rows])
            for part, total, slope in zip(parts[1:], seen[1:], slopes[1:]):
                total += slope**2
                part -= rate * slope / np.sqrt(total)
            model.intercept -= rate * error.sum() / batch
    return model


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the fewest errors, in the middle of its gap; the default without both classes."""
    if not 0 < labels.sum() < len(labels):
        return TOXIC_SCORE
    order = np.argsort(scores)
    scores, labels = scores[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(labels)])  # toxic texts below each cut
    errors = missed + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    cut = int(errors.argmin())
    around = np.concatenate([[0.0], scores, [1.0]])
    return float((around[cut] + around[cut + 1]) / 2)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit on four fifths of at most ``max_rows`` labelled documents and set thresholds by language on the rest.

    Words are hashed in tasks; the driver gets their buckets.
    """

    def hashed(column: pa.Array) -> pa.Array:
        return pa.array([word_buckets(text).tobytes() for text in text_bytes(column)], type=pa.binary())

    sample = labelled_texts(documents, labels, label, max_rows, keep=("lang",))
    sample = sample.select("__key", "label", "lang", F.arrow_udf(hashed, "binary")(F.col("text").cast("binary")).alias("w"))
    sample = sample.toArrow().sort_by("__key")
    texts = [np.frombuffer(w.as_py(), np.int32).reshape(-1, len(_BEGINNINGS) + 1) for w in sample["w"]]
    toxic = (sample["label"].to_numpy() >= 0.5).astype(np.int64)
    later = np.arange(len(texts)) % 5 == 4
    model = fit_network([t for t, x in zip(texts, later) if not x], toxic[~later])
    languages = np.array(sample["lang"].to_pylist(), dtype=object)
    scores = np.array([model.predict(t) if x else 0.0 for t, x in zip(texts, later)])
    for language in set(languages[later]):
        own = later & np.array([x == language for x in languages])
        model.thresholds[language] = calibrate(scores[own], toxic[own])
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Column of toxicity probabilities; a null text counts as empty."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.predict(word_buckets(text)) for text in text_bytes(column)], type=pa.float64())

    return F.arrow_udf(score, "double")(text.cast("binary"))


def language_threshold(model: ToxicityModel, language: Column) -> Column:
    """The score from which a text of this language counts as toxic."""
    known = {k: v for k, v in model.thresholds.items() if k is not None}
    if not known:
        return F.lit(TOXIC_SCORE)
    table = F.create_map(*(F.lit(x) for pair in sorted(known.items()) for x in pair))
    return F.coalesce(F.try_element_at(table, language), F.lit(TOXIC_SCORE))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from 0.5 on), and ``flagged`` by its language's threshold."""
    documents = read_table(spark, source_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, source_dir, "labels"))
    scored = documents.select("doc_id", "lang", toxicity_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        (F.col("score") >= language_threshold(model, F.col("lang"))).alias("flagged"),
    )
