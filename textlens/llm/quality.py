"""Document quality filtering with a Bradley-Terry ranking model (Bradley and Terry, 1952).

A document's strength is a weighted sum of its text features. The probability that it is preferred
to another document is the logistic function of their difference in strength. Weights are fitted to
preference pairs. Strengths are only relative, so the threshold is calibrated to a quantile of them.
A document's score is the probability that it is preferred to a document at the threshold.
"""

import string
from collections import Counter
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    zip_with,
)

from textlens.llm.documents import text_bytes, unique_column_name
from textlens.llm.tasks import with_computed_columns
from textlens.operators.joins import measured, get_table_size

# Byte classes whose relative frequencies are used as features. All other bytes form an extra class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    *(char.encode() for char in string.punctuation),
]
_BYTE_TO_CLASS = np.array(
    [
        [byte in byte_class for byte_class in (*_BYTE_CLASSES, [byte])].index(True)
        for byte in range(256)
    ]
)
_SYMBOLS = [byte for byte in string.punctuation.encode() if byte not in b".,'\"-"]

_QUANTILE_ACCURACY = 100_000


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute byte-class frequency, word length and repetition features, all roughly in [0, 1]."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    class_freqs = np.bincount(_BYTE_TO_CLASS, byte_freqs, len(_BYTE_CLASSES) + 1)
    words = text.split()
    lines = [line for line in text.split(b"\n") if line]
    n_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    rates = [
        byte_freqs[_SYMBOLS].sum(),
        (word_lengths == 1).sum() / n_words,
        (word_lengths <= 3).sum() / n_words,
        (word_lengths >= 20).sum() / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (len(words) - len(word_counts)) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    log_sizes = [np.log1p(word_lengths.sum() / n_words) / 3, np.log1p(len(words)) / 30]
    return np.concatenate([np.sqrt(class_freqs), np.sqrt(rates), log_sizes]).astype(
        np.float32
    )


N_FEATURES = len(extract_text_features(b""))


def _with_features(docs: DataFrame, output_col: str = "features") -> DataFrame:
    def compute_features(texts: pa.Array) -> list:
        return [[extract_text_features(text) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, compute_features, f"{output_col} array<float>", text_bytes()
    )


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranker with feature ``weights`` and a minimum passing strength, ``bar``."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    bar: float = 0.0

    def strength(self, features: Column) -> Column:
        weights = lit(list(self.weights))
        terms = zip_with(features, weights, lambda value, weight: value * weight)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def fit_preferences(differences: np.ndarray, l2_penalty: float = 1e-5) -> QualityRanker:
    """Fit weights to pairwise feature differences (preferred minus rejected) by Newton's method.

    Minimises the mean logistic loss plus ``l2_penalty`` times half the squared norm of the weights.
    """
    weights = np.zeros(differences.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -differences @ w).mean() + l2_penalty * (w @ w) / 2

    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = l2_penalty * weights - error_prob @ differences / len(differences)
        hessian = (
            (differences.T * (error_prob * (1 - error_prob)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return QualityRanker(tuple(weights.tolist()))


def _sample_features(df: DataFrame, n_rows: int, max_rows: int) -> np.ndarray:
    """Collect up to ``max_rows`` of the ``n_rows`` feature vectors, sampled by row content hash."""
    sample_key = pmod(xxhash64(*df.columns), lit(1 << 53)) / (1 << 53)
    candidates = df.filter(sample_key < 2 * max_rows / n_rows)
    features = (
        candidates.orderBy(sample_key)
        .limit(max_rows)
        .select("features")
        .toArrow()["features"]
    )
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )


def train_from_pairs(pairs: DataFrame, max_pairs: int = 100_000) -> QualityRanker:
    """Train a ranker on up to ``max_pairs`` rows with text columns ``better`` and ``worse``.

    Null text is treated as empty, and empty input gives all-zero weights. Call
    ``calibrate_threshold`` afterwards to set the threshold.
    """
    for column in ("better", "worse"):
        pairs = _with_features(pairs.withColumn("text", col(column)), column)
    difference = zip_with("better", "worse", lambda better, worse: better - worse)
    differences = measured(pairs.select(difference.alias("features")))
    n_pairs = get_table_size(differences).rows
    return (
        fit_preferences(_sample_features(differences, n_pairs, max_pairs))
        if n_pairs
        else QualityRanker()
    )


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
) -> QualityRanker:
    """Train a ranker on ``labels`` (``doc_id``, ``quality``), preferring label 1 to label 0.

    Weights are fitted to random pairs drawn from at most ``max_examples`` documents per class. The
    threshold is the strength quantile, over all labelled documents, at which the rejection rate
    equals the fraction labelled 0.

    Null, non-binary and unmatched labels are ignored, and duplicate labels count once. Documents
    with conflicting labels are excluded. If either class is then missing, no pairs can be formed
    and the ranker passes every document with a score of 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
    )
    # Extract features before the join, as they are much smaller to shuffle than the text.
    features_df = _with_features(
        docs.select("doc_id", "text").dropna(subset="doc_id")
    ).drop("text")
    examples = measured(features_df.join(valid_labels, "doc_id").drop("highest"))
    label_counts = dict(examples.groupBy("quality").count().collect())
    if len(label_counts) < 2:
        return QualityRanker()

    negatives, positives = (
        _sample_features(
            examples.filter(col("quality") == label), label_counts[label], max_examples
        )
        for label in (0, 1)
    )
    n_pairs = pairs_per_example * max(len(positives), len(negatives))
    rng = np.random.default_rng(0)
    pos_idx, neg_idx = (
        rng.permutation(n_pairs) % len(sample) for sample in (positives, negatives)
    )
    ranker = fit_preferences(positives[pos_idx] - negatives[neg_idx])
    return _fit_threshold(
        ranker, examples, label_counts[0] / (label_counts[0] + label_counts[1])
    )


def calibrate_threshold(
    ranker: QualityRanker, docs: DataFrame, quantile: float
) -> QualityRanker:
    """Return a ranker that rejects the bottom ``quantile`` fraction of ``docs``, barring ties."""
    return _fit_threshold(
        ranker, measured(_with_features(docs.select("text")).drop("text")), quantile
    )


def _fit_threshold(
    ranker: QualityRanker, features_df: DataFrame, quantile: float
) -> QualityRanker:
    """Set the threshold midway between the highest rejected and lowest accepted strengths."""
    if not (n_rows := get_table_size(features_df).rows):
        return ranker
    quantiles = np.clip(
        [quantile - 0.5 / n_rows, quantile + 0.5 / n_rows], 0, 1
    ).tolist()
    strength = ranker.strength(col("features"))
    (bounds,) = features_df.agg(
        percentile_approx(strength, quantiles, _QUANTILE_ACCURACY)
    ).first()
    return replace(ranker, bar=sum(bounds) / 2)


def score_quality(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add ``strength``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Reads only the text, without truncation, and requires no shuffle. Null text is scored as empty
    text, whose features are all 0. Identical texts get the same score, and a strength equal to the
    threshold passes. Ids may be null or duplicated. Empty input gives an empty result. Other
    columns are preserved unless they share a name with an output column.
    """
    features_col = unique_column_name(docs, "features")
    return (
        _with_features(docs, features_col)
        .withColumn("strength", ranker.strength(col(features_col)))
        .withColumn("score", 1 / (1 + exp(ranker.bar - col("strength"))))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
        .drop(features_col)
    )
