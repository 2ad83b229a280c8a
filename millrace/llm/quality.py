"""Quality classifier using regularised quadratic discriminant analysis (QDA) on text statistics.

The good and bad classes are each modelled as a single Gaussian. Fitting needs only per-class sums and sums of
products, so it uses every labelled document. Scoring is a map over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from millrace.llm.arrays import map_in_batches, split_batches
from millrace.llm.corpus import select_id_and_text, sanitize_text
from millrace.llm.key_filter import KeyFilter
from millrace.llm.text_statistics import STATISTICS, text_statistics

_NUM_FEATURES = len(STATISTICS)
# Keeps the covariance matrix invertible when a feature is constant across all examples.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian that stores the inverse Cholesky factor of its covariance matrix."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the prior-weighted density, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A class with no examples is None. All texts score 1 if `bad` is None, or 0 if only `good` is None."""

    bad: Gaussian | None
    good: Gaussian | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text belongs to the good class. Null is treated as empty text."""
        if self.bad is None or self.good is None:
            return lit(float(self.bad is None))

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            return map_in_batches(
                lambda batch: pa.array(self.probabilities(text_statistics(batch))),
                texts,
            )

        return score_udf(sanitize_text(text))


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer product v v^T over each class's examples, where v is the feature vector with a leading 1."""
    id_filter = KeyFilter.of(labels, "doc_id")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batch.filter(id_filter.passes(batch["doc_id"].to_numpy()))
            for batch in batches
        ):
            vectors = np.column_stack(
                [np.ones(len(batch)), text_statistics(batch["text"])]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "vector": list(vectors)})

    sum_exprs = (
        f"sum(vector[{min(idx)}] * vector[{max(idx)}])"
        for idx in np.ndindex(_NUM_FEATURES + 1, _NUM_FEATURES + 1)
    )
    features = (
        select_id_and_text(docs)
        .dropna()
        .mapInArrow(extract_features, "doc_id long, vector array<double>")
    )
    totals = (
        features.join(labels, "doc_id")
        .groupBy("quality")
        .agg(expr(f"array({', '.join(sum_exprs)})"))
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for quality, sums in totals.collect():
        moments[int(quality)].flat = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    average = moments / max(moments[0, 0], 1)
    return average[0, 1:], average[1:, 1:] - np.outer(average[0, 1:], average[0, 1:])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the classifier on all documents labelled 1 (good) or 0 (bad) in `labels` (`doc_id`, `quality`).

    Each class covariance is blended with the pooled covariance using weight `pooling`, then shrunk toward the
    diagonal matrix of overall variances using weight `shrinkage`, which must be positive.

    Rows with a null ID, labels other than 0 and 1, and other columns are ignored. Labels are deduplicated but
    documents are not. A document with both labels contributes to both classes.
    """
    labels = (
        labels.select(col("doc_id").cast("long"), "quality")
        .filter(col("quality").isin(0, 1))
        .distinct()
    )
    moments = _class_moments(docs, labels)
    priors = moments[:, 0, 0] / max(moments[:, 0, 0].sum(), 1)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = sum(prior * covariance for prior, covariance in zip(priors, covariances))
    variances = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + _MIN_VARIANCE
    )

    def build_gaussian(
        mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> Gaussian | None:
        blended = (1 - pooling) * covariance + pooling * pooled
        return (
            Gaussian.of(mean, (1 - shrinkage) * blended + shrinkage * variances, prior)
            if prior
            else None
        )

    return QualityModel(*map(build_gaussian, means, covariances, priors))
