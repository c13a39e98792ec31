"""Quality classifier: histogram gradient-boosted trees over statistics of each document.

Training runs on the driver over a bounded sample of labelled documents, reduced to one row of
statistics each; scoring runs in Spark tasks over Arrow batches. A fitted ensemble is three arrays
(split feature, split threshold, leaf value), so a batch walks all trees with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.training import is_held_out, labelled_texts, text_bytes
from fareway.sources.tables import read_table

#: Labelled documents a fit reads at most; more rows do not improve trees of this size.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[list(range(65, 91)) + list(range(97, 123)) + list(range(128, 256))] = True
_SENTENCE = np.isin(np.arange(256), list(b".,;:?'\"-()"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_SYMBOL = ~(_LETTERS | _SENTENCE | _SPACE | _DIGIT)

STATISTICS = (
    "log_words", "mean_word_bytes", "longest_word", "distinct_words", "distinct_pairs",
    "short_words", "log_lines", "words_per_line", "repeated_lines", "upper", "letters",
    "digits", "sentence_marks", "symbols", "non_ascii", "full_stops", "byte_entropy",
)


def statistics(text: bytes) -> list[float]:
    """The values named in ``STATISTICS``; all zero but the counts' logarithms for an empty text."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size = max(len(text), 1)
    words = text.split()
    n = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = list(map(len, words))
    shares = counts[counts > 0] / size
    return [
        np.log1p(len(words)),
        sum(lengths) / n,
        min(max(lengths, default=0), 1000),
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(1 for x in lengths if x < 4) / n,
        np.log1p(len(lines)),
        len(words) / max(len(lines), 1),
        1 - len(set(lines)) / max(len(lines), 1),
        counts[65:91].sum() / size,
        counts[_LETTERS].sum() / size,
        counts[_DIGIT].sum() / size,
        counts[_SENTENCE].sum() / size,
        counts[_SYMBOL].sum() / size,
        counts[128:].sum() / size,
        counts[ord(".")] / n,
        float(-(shares * np.log2(shares)).sum()),
    ]


def statistics_matrix(column: pa.Array) -> np.ndarray:
    rows = [statistics(text) for text in text_bytes(column)]
    return np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin = np.full(len(rows), self.base)
        if self.feature.size:
            trees = np.arange(len(self.feature))
            node = np.zeros((len(rows), len(trees)), dtype=np.int64)
            each = np.arange(len(rows))[:, None]
            inner = self.feature.shape[1]
            while node.size and node[0, 0] < inner:
                right = rows[each, self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            margin += self.leaf[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    ridge: float = 1.0,
) -> BoostedTrees:
    """Boost trees on the logistic loss; each split is the best edge of the per-node histograms.

    With no rows or only one class the result is a constant near that class's share.
    """
    positive = float(labels.sum())
    share = (positive + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if positive in (0.0, float(len(labels))):
        none = np.zeros((0, inner))
        return BoostedTrees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    width = rows.shape[1]
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0).T  # width x (bins - 1)
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    margin = np.full(len(labels), base)
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (count, width, bins)
            total = count * width * bins
            g = np.bincount(at, np.repeat(slope, width), total).reshape(shape).cumsum(axis=2)
            h = np.bincount(at, np.repeat(curve, width), total).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain = gain[:, :, :-1].reshape(count, -1)
            best = gain.argmax(axis=1)
            split, edge = best // (bins - 1), best % (bins - 1)
            useful = gain[np.arange(count), best] > 1e-9
            features[tree, first : first + count] = split
            thresholds[tree, first : first + count] = np.where(useful, edges[split, edge], np.inf)
            own = node - first
            node = 2 * node + 1 + (rows[np.arange(len(rows)), split[own]] > thresholds[tree, first + own])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        leaves[tree] = rate * g / (h + ridge)
        margin += leaves[tree, leaf]
    return BoostedTrees(base, features, thresholds, leaves)


def train_quality_model(
    documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS
) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    Statistics are computed in tasks; only they (17 numbers a document) come to the driver.
    """
    measure = F.arrow_udf(_statistics_lists, "array<double>")
    sample = (
        labelled_texts(documents, labels, label, max_rows)
        .select("__key", "label", measure(F.col("text").cast("binary")).alias("row"))
        .toArrow()
        .sort_by("__key")
    )
    rows = np.array(sample["row"].to_pylist(), dtype=np.float64).reshape(-1, len(STATISTICS))
    return fit_trees(rows, sample["label"].to_numpy() >= 0.5)


def _statistics_lists(column: pa.Array) -> pa.Array:
    return pa.array(list(statistics_matrix(column)), type=pa.list_(pa.float64()))


def quality_score(model: BoostedTrees, text: Column) -> Column:
    """Column of quality probabilities for a text column; null and empty texts are scored as empty."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.predict(statistics_matrix(column)), type=pa.float64())

    return F.arrow_udf(score, "double")(text.cast("binary"))


def keep_good_documents(documents: DataFrame, model: BoostedTrees, min_score: float = KEEP_SCORE) -> DataFrame:
    """The documents whose quality score reaches ``min_score``, with all their columns."""
    return documents.where(quality_score(model, F.col("text")) >= min_score)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on)."""
    documents = read_table(spark, source_dir, "documents")
    model = train_quality_model(documents, read_table(spark, source_dir, "labels"))
    scored = documents.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
