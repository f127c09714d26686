"""Language identification by multinomial logistic regression on character n-grams.

Each text is represented as a TF-IDF vector of hashed n-grams, with document frequencies computed
over all labelled texts. The model is trained on a bounded sample using FTRL-Proximal (McMahan et
al. 2013), whose elastic-net penalty produces sparse weights. The predicted probabilities are then
calibrated by temperature scaling on a holdout set (Guo et al. 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from lapsewise.functions.draws import DEFAULT_SEED, random_fraction
from lapsewise.llm import corpus
from lapsewise.llm.kernels.arrays import iter_text_bytes
from lapsewise.llm.kernels.features import ngram_counts, tf_idf
from lapsewise.llm.kernels.sparse import Sparse, iter_mini_batches, softmax
from lapsewise.llm.samples import collect_examples
from lapsewise.operators.skew import unique_column_name
from lapsewise.runtime.scratch import materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_HOLDOUT_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageSettings:
    """Sampling limits and hyperparameters for the language classifier.

    The sample is balanced across languages and limited to ``max_rows`` rows and ``max_bytes`` of
    features. There are ``2 ** hash_bits`` features. ``alpha`` and ``beta`` set the per-feature
    learning rate, and ``l1`` and ``l2`` are the regularization strengths.
    """

    max_rows: int = 6000
    max_bytes: int = 64 * 2**20
    longest_ngram: int = 3
    hash_bits: int = 17
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has a row per feature and a column per language."""

    settings: LanguageSettings
    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each row's full text, and its probability.

        The output columns, ``lang_pred`` and ``score``, overwrite any with the same names. They are
        ``und`` and 0 if the text is null or has no letters, or if the model has no languages. Ties
        go to the language that sorts first. Duplicate rows get the same prediction, and empty input
        gives empty output.
        """
        temp_col = unique_column_name(docs, "verdict")
        fields = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
        return (
            docs.withColumn(temp_col, self._verdict())
            .withColumns(fields)
            .drop(temp_col)
        )

    def accept(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all of the model's languages. A model with no languages only
        filters out texts without letters.
        """
        if not self.languages:
            return docs.filter(_has_letter())
        prediction = self._verdict()
        is_allowed = prediction["lang_pred"].isin(
            list(self.languages if languages is None else languages)
        )
        return docs.filter(is_allowed & (prediction["score"] >= min_score))

    def _verdict(self) -> Column:
        max_n = self.settings.longest_ngram
        bits = self.settings.hash_bits
        idf = self.idf
        weights = self.weights / self.temperature
        languages = self.languages
        unknown = UNDETERMINED

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array, letter_mask: pa.Array) -> pa.Array:
            labels = [unknown] * len(texts)
            scores = np.zeros(len(texts))
            for row, (text, has_letter) in enumerate(
                zip(iter_text_bytes(texts), letter_mask.to_pylist())
            ):
                if has_letter and languages:
                    index, value = tf_idf(ngram_counts(text, max_n, bits), idf)
                    probs = softmax((value @ weights.take(index, axis=0)).astype(float))
                    labels[row], scores[row] = languages[probs.argmax()], probs.max()
            columns = [pa.array(labels, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict_language(col("text"), _has_letter())


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    settings: LanguageSettings = LanguageSettings(),
) -> LanguageModel:
    """Fit a language classifier on labelled rows whose text contains a letter.

    Only ``text`` and ``label_col`` are read. Duplicates count towards document frequencies but are
    deduplicated for training. The model does not depend on row order or partitioning.
    """
    labelled = docs.select(
        "text", corpus.column(label_col).cast("string").alias("label")
    )
    labelled = labelled.filter(col("label").isNotNull() & _has_letter())
    idf = _compute_idf(labelled, settings)
    labels, vectors = collect_examples(
        _sample_training_rows(labelled, idf, settings), settings.max_bytes
    )
    languages, classes = np.unique(labels, return_inverse=True)

    is_holdout = np.zeros(len(classes), bool)
    for class_rows in (
        np.flatnonzero(classes == class_id) for class_id in range(len(languages))
    ):
        is_holdout[class_rows[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]] = True
    train_vectors = [vectors[row] for row in np.flatnonzero(~is_holdout)]
    weights = _fit_ftrl(train_vectors, classes[~is_holdout], len(languages), settings)
    logits = [
        vectors[row].value @ weights[vectors[row].index]
        for row in np.flatnonzero(is_holdout)
    ]
    temperature = fit_temperature(np.array(logits), classes[is_holdout])
    return LanguageModel(settings, tuple(languages), idf, weights, temperature)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 given no examples or a single class.

    The example with the smallest margin is added again with its runner-up class as the label, so
    that a model with no errors does not become arbitrarily overconfident.
    """
    if len(classes) == 0 or logits.shape[1] == 1:
        return 1.0
    gaps = logits.max(axis=1, keepdims=True) - logits
    margins = np.sort(gaps, axis=1)[:, 1]
    label_gap_sum = gaps[np.arange(len(classes)), classes].sum() + margins.min()
    gaps = np.vstack([gaps, gaps[margins.argmin()]])

    def loss(temperature: float) -> float:
        return (
            label_gap_sum / temperature
            + np.log(np.exp(-gaps / temperature).sum(axis=1)).sum()
        )

    return float(min(_TEMPERATURES, key=loss))


def _has_letter() -> Column:
    return corpus.text().rlike(r"\p{L}")


def _compute_idf(labelled: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature over all rows."""
    max_n = settings.longest_ngram
    bits = settings.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(2**bits + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for text in iter_text_bytes(batch["text"]):
                doc_freqs[ngram_counts(text, max_n, bits).index] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(2**bits + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_training_rows(
    labelled: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, with their TF-IDF vectors as features.

    A text's random ``draw`` times its language's row count estimates its rank within that language.
    Ordering by this rank, ``turn``, balances the sample across languages.
    """
    max_n = settings.longest_ngram
    bits = settings.hash_bits

    @arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = (
            tf_idf(ngram_counts(text, max_n, bits), idf)
            for text in iter_text_bytes(texts)
        )
        return pa.array([vector.to_bytes() for vector in vectors], pa.binary())

    candidates = labelled.withColumn(
        "draw", random_fraction(settings.seed, "language", "text")
    )
    keys = materialize(candidates.select("label", "draw").distinct())
    label_counts = keys.groupBy("label").count().limit(_MAX_LANGUAGES + 1).toArrow()
    if len(label_counts) > _MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {_MAX_LANGUAGES} languages")
    sampled_keys = (
        keys.join(
            broadcast(labelled.sparkSession.createDataFrame(label_counts)), "label"
        )
        .select("label", "draw", (col("draw") * col("count")).alias("turn"))
        .orderBy("turn", "label")
        .limit(settings.max_rows)
    )
    examples = candidates.join(broadcast(sampled_keys), ["label", "draw"]).distinct()
    return examples.select("turn", "label", extract_features("text").alias("features"))


def _fit_ftrl(
    vectors: Sequence[Sparse],
    classes: np.ndarray,
    n_classes: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Run mini-batch FTRL-Proximal. Weights are computed lazily from two accumulators."""
    z = np.zeros((2**settings.hash_bits, n_classes), np.float32)
    grad_sq_sum = np.zeros_like(z)

    def compute_weights(features) -> np.ndarray:
        soft_thresholded = z[features] - np.clip(z[features], -settings.l1, settings.l1)
        inverse_rate = (settings.beta + np.sqrt(grad_sq_sum[features])) / settings.alpha
        return -soft_thresholded / (inverse_rate + settings.l2)

    for rows, feature_idx, matrix in iter_mini_batches(
        vectors, 32, settings.epochs, 100, settings.seed
    ):
        weights = compute_weights(feature_idx)
        errors = softmax(matrix @ weights)
        errors[np.arange(len(rows)), classes[rows]] -= 1
        gradient = matrix.T @ errors
        old_sum = grad_sq_sum[feature_idx]
        grad_sq_sum[feature_idx] = new_sum = old_sum + gradient**2
        z[feature_idx] += (
            gradient - (np.sqrt(new_sum) - np.sqrt(old_sum)) / settings.alpha * weights
        )
    return compute_weights(slice(None))
