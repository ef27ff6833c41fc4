"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) turn the Gaussian kernel into a linear problem of fixed size.
The normal equations are sums over rows, so training uses every labelled row and collects only the sums to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaymill.llm.arrays import (
    build_alphabet,
    to_code_points,
    distinct,
    flatten_lists,
    to_list_array,
    owners,
    shingle_hashes,
    split_words,
    build_word_byte_mask,
)
from assaymill.llm.frames import column, packed, map_texts, unpack_with_results
from assaymill.operators.joins import Lookup
from assaymill.sources.workspace import checkpoint_with_metrics

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_word_share",
    "space_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# Punctuation found in ordinary prose. Any other character that is not a letter, digit or space counts as a symbol.
_PUNCTUATION = ".,;:'\"()-?’“”…。，、"
_SPACE, _CAPITAL, _DIGIT, _MARK, _SYMBOL, _LETTER = range(6)
_NOT_LINE_END = build_word_byte_mask(b"\r\n")
# Bin width for ridge scores, which are clipped to [-1, 2] and binned before calibration.
_SCORE_STEP = 0.002


def document_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text as an array column. All values are 0 for null or empty text."""
    return map_texts(_compute_statistics, "array<double>", text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    n_texts = len(texts)
    words = split_words(texts)
    lines = split_words(texts, _NOT_LINE_END)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    hashes = words.hashes()
    trigrams, n_trigrams = shingle_hashes(hashes, words.offsets, 3)
    n_distinct_words, top_word_count = _distinct_and_max_counts(hashes, n_words)
    word_lengths = words.ends - words.starts
    inv_n_words = 1 / np.maximum(n_words, 1)
    columns = [
        np.log1p(n_words),
        np.log1p(np.bincount(owners(n_words), word_lengths, n_texts) * inv_n_words),
        np.log1p(n_words / np.maximum(n_lines, 1)),
        np.bincount(owners(n_words), (word_lengths > 1) & (word_lengths < 4), n_texts)
        * inv_n_words,
        *_character_ratios(texts).T[:_LETTER],
        n_distinct_words * inv_n_words,
        np.maximum(top_word_count - 1, 0) * inv_n_words,
        (n_trigrams - _distinct_and_max_counts(trigrams, n_trigrams)[0])
        / np.maximum(n_trigrams, 1),
        (n_lines - _distinct_and_max_counts(lines.hashes(), n_lines)[0])
        / np.maximum(n_lines, 1),
    ]
    return to_list_array(
        np.full(n_texts, len(columns)), np.column_stack(columns).ravel()
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    characters = build_alphabet(code_points)
    sizes = np.diff(offsets)
    class_masks = {
        _SPACE: np.strings.isspace(characters),
        _CAPITAL: np.strings.isupper(characters),
        _LETTER: np.strings.isalpha(characters),
        _DIGIT: np.strings.isdigit(characters),
        _MARK: np.isin(characters.view(np.uint32), list(map(ord, _PUNCTUATION))),
    }
    char_classes = np.select(
        list(class_masks.values()), list(class_masks), _SYMBOL
    ).take(code_points)
    counts = np.bincount(
        np.repeat(6 * np.arange(len(sizes)), sizes) + char_classes,
        minlength=6 * len(sizes),
    )
    return counts.reshape(-1, 6) / np.maximum(sizes, 1)[:, None]


def _distinct_and_max_counts(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys, counts = distinct(
        owners(sizes) << 44 | (hashes >> np.uint64(20)).view(np.int64)
    )
    max_counts = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_counts, keys >> 44, counts)
    return np.bincount(keys >> 44, minlength=len(sizes)), max_counts


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        size: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal((len(mean), size // 2))
        return cls(
            mean,
            samples / (bandwidth * np.where(stddev > 1e-9, stddev, np.inf)[:, None]),
        )

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Build the design matrix, one row per array: an intercept, then a cosine and a sine for each frequency."""
        angles = (
            flatten_lists(statistics).reshape(-1, len(self.mean)) - self.mean
        ) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([np.ones(len(features)), features])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` with an isotonic calibration curve defined by ``knots`` and ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Predict the probability of label 1 from ``document_statistics``. Identical texts get identical scores."""

        @F.arrow_udf("double")
        def predict_proba(batch: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(batch) @ self.weights, self.knots, self.probabilities
                ).round(9)
            )

        return predict_proba(statistics)


def with_labels(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality"
) -> DataFrame:
    """Inner join documents to their labels. Multiple labels for a ``key`` are averaged, and null keys never match."""
    raw_labels = labels.select(
        column(key).alias("id"), column(label).cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter("id IS NOT NULL AND label BETWEEN 0 AND 1")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    return unpack_with_results(
        Lookup(mean_labels, ["id"]).join(packed(documents, id=column(key))),
        {label: F.col("label")},
    )


def fit_quality_model(
    examples: DataFrame,
    *,
    statistics: str = "statistics",
    label: str = "quality",
    size: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all ``examples``: rows with ``document_statistics`` and a label in [0, 1].

    ``size`` is the number of Fourier features, and ``bandwidth`` is the kernel width in standard deviations. The
    calibration is fitted to leave-one-out scores, which have a closed form for ridge regression, so it uses
    out-of-sample errors without needing a holdout set.

    Rows whose statistics or label are null or out of range are ignored, as are all other columns. Rows are not
    deduplicated. With a single class, the model always predicts that label; with no examples, it predicts 0.5.
    """
    train_df = examples.select(
        column(statistics).alias("x"), column(label).cast("double").alias("y")
    )
    moment_exprs = {
        f"{f}{i}": f"{f}(x[{i}])"
        for f in ("avg", "stddev_pop")
        for i in range(len(STATISTICS))
    }
    train_df, metrics = checkpoint_with_metrics(
        train_df.filter("y BETWEEN 0 AND 1"), **moment_exprs
    )
    mean, stddev = (
        np.array([metrics[name] or 0.0 for name in moment_exprs])
        .round(9)
        .reshape(2, -1)
    )
    features = FourierFeatures.draw(mean, stddev, size, bandwidth, seed)
    # Coalesce to one partial sum per core, regardless of the number of input partitions.
    train_df = train_df.filter("x IS NOT NULL").coalesce(
        train_df.sparkSession.sparkContext.defaultParallelism
    )

    gram, moment = _normal_equations(train_df, features)
    if not gram[0, 0]:
        return QualityModel(features, moment, np.zeros(1), np.full(1, 0.5))
    inverse = ridge_inverse(gram, ridge)
    weights = inverse @ moment
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            *_leave_one_out_scores(train_df, features, weights, inverse)
        ),
    )


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert the regularized ``gram`` matrix by eigendecomposition.

    ``inv`` and ``solve`` would use the threaded LU factorization, which hangs in OpenBLAS 0.3.30 if it is
    the first threaded call after a fork. PySpark forks to launch its JVM.
    """
    # The intercept is barely regularized, so out-of-distribution documents score close to the base rate.
    return np.linalg.pinv(
        gram + np.diag([1e-6] + [ridge] * (len(gram) - 1)), hermitian=True
    )


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z.T @ Z`` and ``Z.T @ y`` over all rows, where ``Z`` is the design matrix."""
    dim = 2 * features.frequencies.shape[1] + 2
    upper_idx = np.triu_indices(dim)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim, dim))
        for batch in batches:
            design = np.column_stack([features(batch["x"]), batch["y"].to_numpy()])
            products += design.T @ design
        cells = products[np.triu_indices(dim)]
        yield pa.record_batch({"cell": np.arange(len(cells)), "sum": cells})

    partial_sums = train_df.mapInArrow(sum_partition, "cell bigint, sum double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    products = np.zeros((dim, dim))
    products[upper_idx] = products.T[upper_idx] = (
        totals["sum"].to_numpy() if len(totals) else 0
    )
    return products[:-1, :-1], products[:-1, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list:
    """Bin the leave-one-out scores and return each bin's score, row count and label sum, in ascending score order."""

    @F.arrow_udf("bigint")
    def bin_scores(x: pa.Array, y: pa.Array) -> pa.Array:
        design = features(x)
        leverage = np.minimum(np.einsum("ij,ij->i", design @ inverse, design), 1 - 1e-9)
        scores = (design @ weights - leverage * y.to_numpy()) / (1 - leverage)
        return pa.array(np.rint(np.clip(scores, -1, 2) / _SCORE_STEP).astype(np.int64))

    bins = (
        train_df.select(bin_scores("x", "y").alias("step"), "y")
        .groupBy("step")
        .agg(F.count("*"), F.sum("y"))
    )
    bin_idx, counts, label_sums = (
        values.to_numpy() for values in bins.toArrow().sort_by("step").columns
    )
    return [bin_idx * _SCORE_STEP, counts, label_sums]


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending ``scores``. Return each pool's endpoints and mean label."""
    pools: list[tuple[float, float, float, float]] = []
    for high, count, total in zip(scores, counts, label_sums):
        low = high
        while pools and pools[-1][3] * count >= total * pools[-1][2]:
            low, _, prev_count, prev_total = pools.pop()
            count = count + prev_count
            total = total + prev_total
        pools.append((low, high, count, total))
    table = np.array(pools)
    return table[:, :2].ravel(), np.repeat(table[:, 3] / table[:, 2], 2)
