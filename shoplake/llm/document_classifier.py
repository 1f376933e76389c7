"""Logistic regression classifier for document quality, using language-independent surface features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm import text_statistics as statistics
from shoplake.llm.columnar import (
    Columns,
    group_indices,
    split_words,
    with_computed_columns,
)
from shoplake.llm.tables import text_or_empty

NEWTON_STEPS = 50

_HASH_BUCKETS = 1 << 52


def _extract_features(texts: pa.Array) -> Columns:
    words = split_words(texts)
    char_counts = statistics.count_character_classes(texts)
    text_indices = group_indices(words.counts)
    n_words = np.maximum(words.counts, 1)
    adjacent_repeat_text_indices = text_indices[1:][
        (np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)
    ]
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    ratios = np.column_stack(
        [
            char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
            np.bincount(statistics.get_distinct_words(words)[0], minlength=len(texts))
            / n_words,
            np.bincount(adjacent_repeat_text_indices, minlength=len(texts)) / n_words,
            statistics.count_repeated_words(words) / n_words,
            statistics.count_duplicate_lines(texts) / n_lines,
        ]
    )
    log_lengths = np.log1p(
        [words.counts, char_counts.sum(axis=1) / n_words, words.counts / n_lines]
    ).T
    return {
        "features": list(
            np.column_stack(
                [np.sqrt(ratios), log_lengths, 1 / np.sqrt(n_words)]
            ).astype(np.float32)
        )
    }


def with_features(docs: DataFrame) -> DataFrame:
    """Add `features` computed from the full `text`: character class ratios, repetition ratios and length statistics."""
    return with_computed_columns(
        docs, text_or_empty(), "features array<float>", _extract_features
    )


@dataclass(frozen=True)
class DocumentClassifier:
    """Linear model of the log-odds of good quality. `base_log_odds` is the class prior from the training labels."""

    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    base_log_odds: float = 0.0

    def log_odds(self, features: Column) -> Column:
        """Return a document's log-odds of good quality, based only on its features."""
        return sum(
            (weight * features[i] for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def train_classifier(
    labeled_df: DataFrame, max_rows: int = 50_000, l2_penalty: float = 1.0
) -> DocumentClassifier:
    """Fit the classifier with Newton's method on a sample of at most `max_rows` distinct (features, good) rows.

    Sampling is hash-based and therefore deterministic. With no labeled rows, the model always predicts log-odds of 0.
    """
    sample_rate = max_rows / max(labeled_df.count(), 1)
    sample_key = F.pmod(F.xxhash64("features"), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    sampled_df = labeled_df.select("features", "good", sample_key.alias("draw")).filter(
        F.col("draw") < sample_rate
    )
    sample = sampled_df.distinct().orderBy("draw", "good").limit(max_rows).collect()
    if not sample:
        return DocumentClassifier()
    features = np.array([row.features for row in sample])
    labels = np.array([row.good for row in sample], float)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-3)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + l2_penalty * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - l2_penalty * coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    weights = coefficients[:-1] / std
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    return DocumentClassifier(
        tuple(weights.tolist()),
        float(coefficients[-1] - weights @ mean),
        float(np.log(prior_odds)),
    )
