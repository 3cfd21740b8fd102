"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown on a bounded sample of labelled documents: each statistic is cut into bins once, and
splits are chosen from histograms of gradients. The finished trees are flattened into arrays, which
numpy walks for all documents of a batch and all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labelled import MAX_TRAINING_ROWS, held_out, training_sample
from ledgerline.llm.tables import small_batches

#: Score from which a document counts as good.
THRESHOLD = 0.3

#: Shape and pace of the trees.
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, LEAF_PENALTY, MIN_CHILD_WEIGHT = 0.15, 1.0, 2.0

STATISTICS = (
    "log of words", "mean word length", "distinct words", "share of the commonest word", "words repeated at once",
    "upper-case words", "digits", "exclamation marks", "marks of emphasis", "vertical bars", "commas and full stops",
    "lines a word", "distinct lines", "share of the longest line", "longest word",
)


def statistics(text: str | None) -> tuple[float, ...]:
    """The numbers that ``STATISTICS`` names; shares are of words, characters or lines."""
    text = text or ""
    words, lines, size = text.split(), text.split("\n"), max(len(text), 1)
    if not words:
        return (0.0,) * len(STATISTICS)
    n, counts = len(words), Counter(words)
    return (
        float(np.log1p(n)), len(text) / n, len(counts) / n, max(counts.values()) / n, sum(map(eq, words, words[1:])) / n,
        sum(c for w, c in counts.items() if w.isupper() and len(w) > 1) / n, sum(map(text.count, "0123456789")) / size,
        text.count("!") / n, sum(map(text.count, "#*$%&~^=")) / n, text.count("|") / n,
        (text.count(",") + text.count(".")) / n, len(lines) / n, len(set(lines)) / len(lines),
        max(map(len, lines)) / size, float(max(map(len, counts))),
    )


@dataclass
class Trees:
    """Complete binary trees in arrays: node k has children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); greater values go right
    leaf: np.ndarray       # (trees, leaves)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(rows))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[tree, node - inner].sum(axis=1))))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS) -> Trees:
    """Fit boosted trees for a 0/1 label under logistic loss."""
    count, width = rows.shape
    rate = (labels.sum() + 0.5) / (count + 1)
    base = float(np.log(rate / (1 - rate)))
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[1:-1])) if count else np.empty(0) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, f]) for f, c in enumerate(cuts)]) + np.arange(width) * bins
    inner = 2 ** depth - 1
    model = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    margin = np.full(count, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight, node = labels - p, p * (1 - p), np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for x in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + LEAF_PENALTY) + (all_g - g) ** 2 / (all_h - h + LEAF_PENALTY)
                    - all_g ** 2 / (all_h + LEAF_PENALTY))
            gain[(h < MIN_CHILD_WEIGHT) | (all_h - h < MIN_CHILD_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k, (f, b) in enumerate(zip(*divmod(best, bins))):
                if gain[k, f, b] > 1e-9 and b < len(cuts[f]):
                    model.feature[t, first + k], model.threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(count), model.feature[t, node]] > model.threshold[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (gradient, weight))
        model.leaf[t] = LEARNING_RATE * g / (h + LEAF_PENALTY)
        margin += model.leaf[t, node - inner]
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Grow trees on the statistics of at most about ``rows`` labelled documents outside the held-out part."""
    small_batches(docs.sparkSession)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([statistics(t) for t in batch.column(0).to_pylist()], pa.list_(pa.float64())), batch.column(1)],
                ["statistics", "label"])

    sample = training_sample(docs, labels, label_col, rows, id_col, text_col)
    found = sample.mapInArrow(measured, "statistics array<double>, label int").toPandas()
    # The order of arrival must not matter, not even for the last digits of a sum.
    found = sorted(zip(map(tuple, found["statistics"]), found["label"]))
    numbers = np.array([s for s, _ in found], float).reshape(len(found), len(STATISTICS))
    return grow(numbers, np.array([label for _, label in found], float))


def with_scores(docs: DataFrame, trees: Trees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in ``score_col``; NULL counts as an empty text."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([statistics(t) for t in texts], float).reshape(len(texts), len(STATISTICS))
        return pd.Series(trees.score(rows))

    return docs.withColumn(score_col, score(F.col(text_col)))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every document."""
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
