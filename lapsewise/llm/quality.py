"""Document quality scoring with a factorisation machine (Rendle 2010).

The features are a document's hashed words, structural statistics and hashed metadata. Each feature
has a weight and a latent factor vector, and pairwise interactions are inner products of these
vectors. The sum over all pairs equals half of "the square of the sum minus the sum of the squares",
so scoring is linear rather than quadratic in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    log2,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from lapsewise.functions.draws import DEFAULT_SEED, random_bits
from lapsewise.llm import corpus
from lapsewise.llm.kernels.features import (
    METADATA_FEATURES,
    STRUCTURE_FEATURES,
    extract_quality_features,
)
from lapsewise.llm.kernels.sparse import (
    Sparse,
    predict_fm_probability,
    iter_mini_batches,
)
from lapsewise.llm.samples import collect_examples


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the quality model.

    ``max_rows`` and ``max_bytes`` limit the training sample's row count and total feature size.

    ``metadata`` lists the feature columns to use in addition to the text. Numeric columns are
    bucketed by order of magnitude, other columns are categorical, and null is its own category.
    Words are hashed into ``2 ** hash_bits`` features, and factor vectors have ``rank`` dimensions.
    """

    metadata: Sequence[str] = ()
    max_rows: int = 12_000
    max_bytes: int = 64 * 2**20
    hash_bits: int = 17
    rank: int = 8
    learning_rate: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class QualityModel:
    """A fitted model, with one entry in ``weights`` and one row in ``factors`` per feature."""

    settings: QualitySettings
    weights: np.ndarray
    factors: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column with the predicted probability of label 1.

        Text is never truncated, and null text is treated as empty. Duplicate rows get the same
        score, and empty input produces empty output.
        """
        hash_bits = self.settings.hash_bits
        weights = self.weights
        factors = self.factors

        @arrow_udf("double")
        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            probabilities = [
                predict_fm_probability(
                    values.astype(float),
                    weights[indices],
                    factors.take(indices, axis=0),
                )
                for indices, values in extract_quality_features(
                    texts, metadata, hash_bits
                )
            ]
            return pa.array(probabilities, pa.float64())

        return docs.withColumn(
            "score", predict_proba(col("text"), _metadata(docs, self.settings))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a label of 0 or 1 in ``labels``.

    Other labels, null ids and labels with no matching document are ignored. Duplicate rows count as
    one example, and a document with both labels counts as two. With no examples, every score is
    0.5. The model does not depend on row order or partitioning.
    """
    targets, vectors = collect_examples(
        _sample_training_rows(docs, labels, label_col, settings), settings.max_bytes
    )
    return QualityModel(settings, *_fit_adagrad(vectors, targets, settings))


def _metadata(docs: DataFrame, settings: QualitySettings) -> Column:
    hashes = []
    for name in settings.metadata:
        value = corpus.column(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * floor(log2(1 + F.abs(value.cast("double"))))
        hashes.append(xxhash64(lit(name), value.cast("string")))
    return array(*hashes).cast("array<long>")


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, label_col: str, settings: QualitySettings
) -> DataFrame:
    """Sample at most ``max_rows`` examples, selecting ids first to avoid shuffling the text."""
    hash_bits = settings.hash_bits

    @arrow_udf("binary")
    def encode_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        vectors = extract_quality_features(texts, metadata, hash_bits)
        return pa.array([vector.to_bytes() for vector in vectors], pa.binary())

    valid_labels = labels.filter(corpus.column(label_col).isin(0, 1))
    sampled_labels = (
        valid_labels.select(
            corpus.doc_id(), corpus.column(label_col).cast("int").alias("label")
        )
        .distinct()
        .join(docs.select(corpus.doc_id()).distinct(), "doc_id")
        .withColumn("turn", random_bits(settings.seed, "quality", "doc_id"))
        .orderBy("turn", "label")
        .limit(settings.max_rows)
    )
    feature_inputs = docs.select(
        corpus.doc_id(), "text", _metadata(docs, settings).alias("metadata")
    )
    return (
        feature_inputs.join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", encode_features("text", "metadata"))
        .groupBy("turn", "label")
        .agg(F.min("features").alias("features"))
    )


def _fit_adagrad(
    vectors: Sequence[Sparse], targets: np.ndarray, settings: QualitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and factors by minimising the logistic loss with AdaGrad.

    Each structural statistic's knot features sum to 1, so no separate bias term is needed.
    """
    shape = (
        STRUCTURE_FEATURES + METADATA_FEATURES + 2**settings.hash_bits,
        1 + settings.rank,
    )
    params = (
        np.random.default_rng(settings.seed).normal(0, 0.01, shape).astype(np.float32)
    )
    grad_sq_sum = np.zeros(shape, np.float32)
    for rows, active_features, matrix in iter_mini_batches(
        vectors, 64, settings.epochs, 150, settings.seed
    ):
        active_params = params[active_features]
        weights = active_params[:, 0]
        factors = active_params[:, 1:]
        errors = (
            predict_fm_probability(matrix, weights, factors) - targets[rows]
        ).astype(np.float32)
        factor_grad = matrix.T @ (errors[:, None] * (matrix @ factors))
        factor_grad -= (errors @ matrix**2)[:, None] * factors
        grad = (
            np.column_stack([errors @ matrix, factor_grad]) / len(rows)
            + settings.l2 * active_params
        )
        grad_sq_sum[active_features] += grad**2
        step_size = settings.learning_rate / (
            np.sqrt(grad_sq_sum[active_features]) + 1e-2
        )
        params[active_features] = active_params - step_size * grad
    # Zero out features unseen in training so their random initialisation does not affect scores.
    params[~grad_sq_sum.any(axis=1)] = 0
    return params[:, 0].copy(), params[:, 1:].copy()
