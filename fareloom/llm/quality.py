"""Document quality classifier using kernel ridge regression on text statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only needs fixed-size normal
equations, summed across all partitions of the labelled data. Accumulating them per fold gives out-of-fold scores at no
extra cost. These scores are used to select the ridge penalty and fit the isotonic calibration.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from fareloom.llm import ragged
from fareloom.llm.tasks import apply_text_udf, sum_partition_arrays
from fareloom.llm.words import Words, distinct_per_text, mix64
from fareloom.workspace import stored

# Each character class contributes one statistic: its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "short_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "commonest_word",
    *_CHARACTER_CLASSES,
)

_FOLDS = 5
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_MAX_Z_SCORE = 4
_SCORE_BINS = np.linspace(-0.5, 1.5, 2001)


@dataclass(frozen=True)
class FourierFeatures:
    """Random feature map whose inner products approximate a Gaussian kernel. The last feature is a constant bias term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(statistics))])

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve that maps scores (`knots`) to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        statistics = compute_text_statistics(texts)
        calibrated = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.chances
        )
        return pa.array(
            np.where(statistics[:, STATISTICS.index("log_words")] > 0, calibrated, 0.0)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that have a row in `labels` (doc_id, quality), where 1 is high quality and 0 is low.

    `bandwidth` is the kernel width, in standard deviations per statistic. Null ids, null labels and texts without
    words are ignored. Multiple labels for one id are averaged, and duplicate documents count once per occurrence.
    With no labels, the model scores every text that has words as 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    statistics = apply_text_udf(
        lambda texts: ragged.to_rows(compute_text_statistics(texts)), "array<double>"
    )
    labelled = docs.select("doc_id", statistics.alias("statistics")).join(
        stored(mean_labels, "quality-labels"), "doc_id"
    )
    examples = stored(
        labelled.filter(col("statistics")[STATISTICS.index("log_words")] > 0).select(
            "statistics",
            "label",
            pmod(xxhash64("statistics"), lit(_FOLDS)).alias("fold"),
        ),
        "quality-examples",
    )

    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(
        *_fit_scaler(examples), directions / (bandwidth * np.sqrt(len(STATISTICS)))
    )
    moments = _compute_fold_moments(examples, features)
    total = moments.sum(axis=0)
    penalty = min(
        _RIDGE_PENALTIES,
        key=lambda p: sum(
            _squared_error(fold, _solve_ridge(total - fold, p)) for fold in moments
        ),
    )
    weights_per_fold = np.stack(
        [_solve_ridge(total - fold, penalty) for fold in moments]
    )
    calibration_curve = fit_isotonic_regression(
        _bin_scores(examples, features, weights_per_fold)
    )
    return QualityModel(features, _solve_ridge(total, penalty), *calibration_curve)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that it is high quality based only on its full text.

    Null texts and texts without words score 0. Every row is scored, and identical texts get the same score.
    """
    return docs.select("doc_id", _quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least `min_score`, with all columns unchanged."""
    return docs.filter(_quality_score(model) >= min_score)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All but the two logarithms are fractions, and none needs a vocabulary."""
    words = Words.of(texts)
    lines = Words.of(texts, b"\r\n")
    n_words = np.maximum(words.counts, 1)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    _, occurrences, n_distinct = distinct_per_text(hashes, words.counts)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, ragged.owners(n_distinct), occurrences - 1)
    n_bigrams = np.maximum(words.counts - 1, 0)
    bigrams = (mix64(hashes[:-1]) + hashes[1:])[
        ragged.concat_ranges(words.offsets[:-1], n_bigrams)
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(ragged.sums(lengths, words.offsets) / n_words),
            ragged.sums(lengths <= 3, words.offsets) / n_words,
            (words.counts - n_distinct) / n_words,
            _duplicate_fraction(bigrams, n_bigrams),
            _duplicate_fraction(lines.hashes(), lines.counts),
            max_repeats / n_words,
            _character_class_fractions(words),
        ]
    )


def fit_isotonic_regression(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on rows of (count, score sum, label sum), sorted by score.

    Returns the mean score and mean label of each pool, both monotonically increasing.
    """
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [(1, 0, 0.5)]).T
    return score_sums / counts, label_sums / counts


def _quality_score(model: QualityModel) -> Column:
    return apply_text_udf(model.probabilities, "double")


def _duplicate_fraction(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (counts - distinct_per_text(hashes, counts)[2]) / np.maximum(counts, 1)


def _character_class_fractions(words: Words) -> np.ndarray:
    class_mask = np.array(
        [
            [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
            for byte in range(256)
        ],
        float,
    )
    texts = np.split(np.frombuffer(words.data, np.uint8), words.text_starts)[1:-1]
    histograms = np.array([np.bincount(text, minlength=256) for text in texts])
    return histograms @ class_mask / np.diff(words.text_starts)[:, None]


def _fit_scaler(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[position] for position in range(len(STATISTICS))]
    mean, stddev = examples.agg(
        *[
            array([zeroifnull(aggregate(column)) for column in columns])
            for aggregate in (avg, stddev_pop)
        ]
    ).first()
    # Clamp the standard deviation so a near-constant training statistic does not make every new text an outlier.
    return np.array(mean), np.maximum(stddev, 0.01)


def _unpack_batch(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    statistics = ragged.to_matrix(batch["statistics"], len(STATISTICS))
    return features(statistics), batch["label"].to_numpy(), batch["fold"].to_numpy()


def _compute_fold_moments(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix [X y]'[X y], which contains both sides of the normal equations."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        moments = np.zeros((_FOLDS, features.width + 1, features.width + 1))
        for batch in batches:
            x, labels, folds = _unpack_batch(batch, features)
            for fold in range(_FOLDS):
                rows = np.column_stack([x[folds == fold], labels[folds == fold]])
                moments[fold] += rows.T @ rows
        return moments

    return sum_partition_arrays(examples, aggregate_partition)


def _solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(moments) - 1), moments[:-1, -1]
    )


def _squared_error(moments: np.ndarray, weights: np.ndarray) -> float:
    augmented_weights = np.append(weights, -1)
    return augmented_weights @ moments @ augmented_weights


def _bin_scores(
    examples: DataFrame, features: FourierFeatures, weights_per_fold: np.ndarray
) -> np.ndarray:
    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bins = np.zeros((len(_SCORE_BINS) + 1, 3))
        for batch in batches:
            x, labels, folds = _unpack_batch(batch, features)
            scores = np.einsum("ij,ij->i", x, weights_per_fold[folds])
            np.add.at(
                bins,
                np.searchsorted(_SCORE_BINS, scores),
                np.column_stack([np.ones(len(x)), scores, labels]),
            )
        return bins

    return sum_partition_arrays(examples, aggregate_partition)
