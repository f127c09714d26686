"""The churn model: a random forest over the five cadence features."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from lapsewise.functions.draws import DEFAULT_SEED
from lapsewise.functions.rules import retention_response_columns
from lapsewise.operators.sampling import number_copies
from lapsewise.schemas import FEATURES, LABEL

# Declaring both classes keeps the forest binary even if one is missing from the training data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Each task caches a bootstrap count and a node id per row and tree.
_ROWS_PER_TASK = 100_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree has at most ``2 ** max_depth`` leaves, so the model sent to every scoring task does
    not grow with the data. The features are few and noisy, so shallow trees perform best;
    ``search_depth`` verifies this.
    """

    trees: int = 200
    max_depth: int = 5
    seed: int = DEFAULT_SEED


DEFAULT_FOREST = ForestSettings()


class Forest(RandomForestClassificationModel):
    """An MLlib forest that creates its Python tree wrappers lazily, since that takes seconds."""

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest."""
        java_class = (
            spark._jvm.org.apache.spark.ml.classification.RandomForestClassificationModel
        )
        return cls(java_class.read().session(spark._jsparkSession).load(path))


class _ForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


@dataclass(frozen=True)
class ChurnModel:
    """A fitted forest and its ordered feature columns."""

    features: tuple[str, ...]
    forest: Forest

    def score(self, df: DataFrame, output_col: str = "proba") -> DataFrame:
        """Add the churn probability to a batch or streaming DataFrame."""
        scored = self.forest.transform(
            df.withColumn("features", feature_vector(self.features))
        )
        return scored.select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def advise(self, df: DataFrame) -> DataFrame:
        """Add the rounded probability, the at-risk flag and the recommended action."""
        return self.score(df, "_proba").select(
            *df.columns, *retention_response_columns(col("_proba"))
        )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the given columns into an MLlib vector."""
    return array_to_vector(array(*features).cast("array<double>"))


def prepare_training_examples(df: DataFrame) -> DataFrame:
    """Return feature vectors and labels, evenly partitioned and deterministically sorted by value.

    Bootstrap sampling depends on row position. A layout determined only by the data gives the same
    forest on any cluster, even when partitions are recomputed after an executor is lost.
    """
    numbered = number_copies(df.select(*FEATURES, LABEL))
    n_rows = numbered.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    n_partitions = max(ceil(n_rows / _ROWS_PER_TASK), _MIN_TASKS)
    return (
        numbered.repartition(n_partitions, *numbered.columns)
        .sortWithinPartitions(*numbered.columns)
        .select(
            feature_vector(FEATURES).alias("features"),
            col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        )
    )


def fit_forest(
    examples: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> ChurnModel:
    """Fit a forest to the output of ``prepare_training_examples``, trying two features per split."""
    estimator = _ForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="2",
        cacheNodeIds=True,
        seed=settings.seed,
    )
    # Copying drops the training summary, which would serialise the session into every scoring task.
    return ChurnModel(FEATURES, estimator.fit(examples).copy())
