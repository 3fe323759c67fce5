"""A quality classifier: Gaussian kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) linearize the kernel, so training reduces to summing
small matrices across partitions. Isotonic regression calibrates ridge scores into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from shelfpulse.functions.columns import ColumnOrName
from shelfpulse.llm.tasks import map_batches, map_texts
from shelfpulse.llm.text_statistics import STATISTICS, text_statistics
from shelfpulse.sources.scratch import materialize, scratch_scope

# For calibration, ridge scores (targeting 0 or 1) are clipped to this range and binned by 0.001.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
    ):
        """Sample `n_features` features for a kernel with per-axis std devs `length_scales`."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, samples / length_scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its size depends on the number of features, not on the corpus."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is high quality, or 0 if null or wordless."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        statistics = text_statistics(texts)
        # Round off floating-point noise that depends on the row's position in the batch.
        raw_scores = np.round(self.features(statistics) @ self.weights + self.prior, 9)
        has_words = statistics[:, STATISTICS.index("log_words")] > 0
        return pa.array(
            np.interp(raw_scores, self.ridge_scores, self.probabilities) * has_words
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 5.0,
    reg_param: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all `docs` (doc_id, text) with a row in `labels` (doc_id, quality 0 or 1).

    `bandwidth` is the kernel width in standard deviations of each statistic. Null ids and labels
    are dropped, multiple labels per document are averaged, and documents are not deduplicated.
    Null texts are treated as empty and other columns are ignored. With no training examples, any
    text that contains a word scores 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    doc_stats = docs.select(
        "doc_id",
        map_texts("text", _compute_statistics, "array<double>").alias("values"),
    )
    with scratch_scope():
        examples = materialize(doc_stats.join(targets, "doc_id").drop("doc_id"))
        if examples.isEmpty():
            return _default_model()
        values = array_to_vector(col("values"))
        mean, std, prior = examples.agg(
            Summarizer.mean(values), Summarizer.std(values), avg("target")
        ).first()
        length_scales = bandwidth * np.maximum(std.toArray(), 0.01)
        features = FourierFeatures.draw(mean.toArray(), length_scales, n_features, seed)
        gram, moments = _normal_equations(examples, features, prior)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        gram_inv = eigenvectors / (eigenvalues + reg_param) @ eigenvectors.T
        weights = gram_inv @ moments
        scores, mean_labels, counts = _leave_one_out_scores(
            examples, features, prior, weights, gram_inv
        )
    probabilities = np.clip(isotonic(mean_labels, counts), 0, 1)
    return QualityModel(features, weights, prior, scores, probabilities)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing sequence to `values` using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values, weights):
        size = 1
        while pools and pools[-1][0] >= mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return np.repeat([mean for mean, _, _ in pools], [size for _, _, size in pools])


def _compute_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(list(text_statistics(texts)))


def _default_model() -> QualityModel:
    features = FourierFeatures(
        np.zeros(len(STATISTICS)), np.zeros((len(STATISTICS), 1))
    )
    return QualityModel(features, np.zeros(2), 0.5, np.array([0.5]), np.array([0.5]))


def _iter_design_matrices(batches: Iterator[pa.RecordBatch], features: FourierFeatures):
    for batch in batches:
        statistics = batch["values"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        yield features(statistics), batch["target"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures, prior: float):
    """Compute Z'Z and Z'y as per-partition partial sums, then aggregate them by matrix row."""

    def sum_partition(batches):
        total = sum(
            design.T @ np.column_stack([design, target - prior])
            for design, target in _iter_design_matrices(batches, features)
        )
        if np.ndim(total):
            yield np.arange(len(total)), list(total)

    sums = map_batches(examples, sum_partition, "feature long, sums array<double>")
    rows = (
        sums.groupBy("feature")
        .agg(Summarizer.sum(array_to_vector(col("sums"))))
        .collect()
    )
    augmented = np.array([row.toArray() for _, row in sorted(rows)])
    return augmented[:, :-1], augmented[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inv: np.ndarray,
) -> np.ndarray:
    """Return the ridge score bins in ascending order, with each bin's mean label and count.

    Each example is scored with the closed-form leave-one-out prediction for ridge regression, so
    calibration uses out-of-sample scores without needing a holdout set.
    """

    def score_partition(batches):
        for design, target in _iter_design_matrices(batches, features):
            leverage = np.einsum("ij,ij->i", design @ gram_inv, design)
            loo_scores = target - (target - prior - design @ weights) / (1 - leverage)
            yield np.clip(loo_scores, *_SCORE_RANGE).round(_SCORE_DECIMALS), target

    scored = map_batches(examples, score_partition, "score double, target double")
    return np.array(
        sorted(scored.groupBy("score").agg(avg("target"), count("*")).collect())
    ).T
