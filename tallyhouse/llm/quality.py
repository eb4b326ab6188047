"""Text quality scoring using Gaussian kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed-size linear
model whose normal equations can be summed across partitions. Isotonic regression on out-of-fold
predictions then calibrates the scores into probabilities.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, stddev_pop, xxhash64

from tallyhouse.llm.blocks import apply_block_udf
from tallyhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tallyhouse.llm.training import sum_over_partitions
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.sources.scratch import materialize

QUALITY_THRESHOLD = 0.5

_N_FOLDS = 5
_OUTPUT_BINS = np.linspace(-0.5, 1.5, 1001)
# Floor on the standard deviation, so that a statistic that is nearly constant in the training data
# doesn't dominate the kernel distances.
_MIN_SPREAD = 0.05


class FourierFeatures(NamedTuple):
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


class QualityModel(NamedTuple):
    """A ridge regression model and its isotonic calibration curve (`outputs`, `chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        outputs = self.features.of(compute_text_statistics(texts)) @ self.weights
        return np.interp(outputs, self.outputs, self.chances)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    n_features: int = 256,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on `labels`, rows of (id, label) with 1 for good and 0 for bad texts.

    Every labelled document row is used, including duplicates. Other label values and unmatched ids
    are ignored. With a single class, every text scores that label; with no labels, it scores 0.5.
    """
    labels_df = labels.toDF("id", "label").withColumn(
        "label", col("label").cast("double")
    )
    labels_df = broadcast_if_small(labels_df.filter(col("label").isin(0, 1)).distinct())
    statistics = apply_block_udf(
        "text", lambda block: [list(compute_text_statistics(block))], "x array<double>"
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = pmod(xxhash64("text"), lit(_N_FOLDS))
    labelled_df = documents.select(key, text).toDF("id", "text").join(labels_df, "id")
    train_df = materialize(
        labelled_df.withColumns({**statistics, "fold": fold}).drop("id", "text")
    )

    stddevs = train_df.agg(
        *[stddev_pop(col("x")[i]) for i in range(len(STATISTICS))]
    ).first()
    stddevs = np.maximum([stddev or 0 for stddev in stddevs], _MIN_SPREAD)
    features = FourierFeatures.draw(
        stddevs * np.sqrt(2 * len(stddevs)), n_features, seed
    )

    n_weights = n_features + 1
    grams, moments = sum_over_partitions(
        train_df,
        partial(_normal_equations, features),
        [(_N_FOLDS, n_weights, n_weights), (_N_FOLDS, n_weights)],
    )
    gram = grams.sum(axis=0) + penalty * np.eye(n_weights)
    moment = moments.sum(axis=0)
    fold_weights = np.linalg.solve(gram - grams, (moment - moments)[..., None])[..., 0]
    (histogram,) = sum_over_partitions(
        train_df,
        partial(_output_histogram, features, fold_weights),
        [(3, len(_OUTPUT_BINS) + 1)],
    )
    return QualityModel(
        features, np.linalg.solve(gram, moment), *fit_isotonic_curve(histogram.T)
    )


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add `score` (probability that the text is good) and `predicted` (1 if >= `threshold`, else 0).

    Null text is scored as an empty string, whose statistics are all 0.
    """
    score = _quality_score(model, text)
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep the rows that `with_quality` predicts to be good, without adding columns."""
    return documents.filter(_quality_score(model, text) >= threshold)


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean output and mean label.

    `bins` has one row of (count, output sum, label sum) per output bin, in ascending order.
    """
    pools = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, output_sums, label_sums = np.array(pools or [[1, 0, 0.5]]).T
    return output_sums / counts, label_sums / counts


def _quality_score(model: QualityModel, text: str) -> Column:
    return apply_block_udf(text, lambda block: [model.scores(block)], "score double")[
        "score"
    ]


def _iter_fold_examples(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (fold, features, labels) for each fold of each batch."""
    for batch in batches:
        statistics = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        for fold in range(_N_FOLDS):
            fold_mask = batch["fold"].to_numpy() == fold
            yield fold, features.of(statistics[fold_mask]), batch["label"].to_numpy()[
                fold_mask
            ]


def _normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> list[np.ndarray]:
    n_weights = len(features.phases) + 1
    grams = np.zeros((_N_FOLDS, n_weights, n_weights))
    moments = np.zeros((_N_FOLDS, n_weights))
    for fold, inputs, labels in _iter_fold_examples(features, batches):
        grams[fold] += inputs.T @ inputs
        moments[fold] += inputs.T @ labels
    return [grams, moments]


def _output_histogram(
    features: FourierFeatures,
    without_fold: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> list[np.ndarray]:
    histogram = np.zeros((3, len(_OUTPUT_BINS) + 1))
    for fold, inputs, labels in _iter_fold_examples(features, batches):
        outputs = inputs @ without_fold[fold]
        bin_indices = np.digitize(outputs, _OUTPUT_BINS)
        for totals, weights in zip(histogram, (None, outputs, labels)):
            totals += np.bincount(bin_indices, weights, len(totals))
    return [histogram]
