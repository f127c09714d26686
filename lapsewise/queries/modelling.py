"""Queries for training data preparation, churn model training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit, max_by, struct

from lapsewise.models.insight import feature_importance
from lapsewise.operators import balancing, sampling
from lapsewise.operators.neighbours import APPROXIMATE
from lapsewise.plans import scoring, training
from lapsewise.plans.building import build_churn_dataset
from lapsewise.queries.inputs import QueryInputs
from lapsewise.schemas import LABEL
from lapsewise.sources.warehouse import Warehouse

# Maximum sample sizes for single-machine training and quick experiments, respectively.
SAMPLE_CAPS = (100_000, 500)

# Lower bound on the churn probabilities reported by the logistic regression baseline.
LOWEST_PROBABILITY = 0.001


def capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw reproducible random samples of the churn dataset, each capped at an exact size."""
    return sampling.capped_samples(QueryInputs(spark, data_dir).dataset(), SAMPLE_CAPS)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the churn dataset into training and test sets, stratified by label."""
    return sampling.split_by_label(QueryInputs(spark, data_dir).dataset())


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's five nearest neighbours within that class."""
    return balancing.minority_neighbours(QueryInputs(spark, data_dir).stored_dataset())


def smote_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``smote_neighbours`` by pruning the least promising search regions."""
    dataset = QueryInputs(spark, data_dir).stored_dataset()
    return balancing.minority_neighbours(dataset, reach=APPROXIMATE)


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the churn dataset's minority class with SMOTE until class sizes are equal."""
    return balancing.balance_classes(QueryInputs(spark, data_dir).stored_dataset())


def churn_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with and without class balancing and return both models' test set probabilities."""
    predictions = training.train_and_compare(
        *_store_dataset(QueryInputs(spark, data_dir))
    )
    return predictions.select(
        "user_id", "cadence_moy", LABEL, "split", "proba_baseline", "proba"
    )


def churn_model_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a challenger and compare it against the latest training run's metrics."""
    inputs = QueryInputs(spark, data_dir)
    latest_metrics = max_by("metrics_json", struct("run_at", "run_id"))
    champion_metrics = inputs.table("training_runs").agg(latest_metrics).first()[0]
    dataset, warehouse = _store_dataset(inputs)
    return training.retrain(dataset, champion_metrics, warehouse)


def churn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold churn probability for every row of the dataset."""
    predictions = training.cross_validate(*_store_dataset(QueryInputs(spark, data_dir)))
    return predictions.select("user_id", "cadence_moy", LABEL, "fold", "proba")


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest depths on the same holdout set and save the best model."""
    return training.search_depth(*_store_dataset(QueryInputs(spark, data_dir)))


def churn_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's churn probability with logistic regression, a baseline for the forest."""
    dataset, warehouse = _store_dataset(QueryInputs(spark, data_dir))
    probability = training.fit_yardstick(dataset, warehouse).probability()
    clipped_probability = greatest(probability, lit(LOWEST_PROBABILITY))
    return dataset.select("user_id", LABEL, clipped_probability.alias("proba"))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then rank the five features by importance."""
    holdout = training.hold_out(QueryInputs(spark, data_dir).dataset())
    return feature_importance(training.fit_balanced(holdout.train), holdout.test)


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then return a churn probability and recommended action per scoring request."""
    inputs = QueryInputs(spark, data_dir)
    requests = inputs.table("predict_requests")
    return scoring.score_and_store_requests(requests, warehouse_with_champion(inputs))


def customer_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then return a churn probability and recommended action per customer."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.score_customers(inputs.orders(), warehouse_with_champion(inputs))


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then compute feature contributions to each at-risk customer's probability."""
    inputs = QueryInputs(spark, data_dir)
    return scoring.explain_risks(inputs.orders(), warehouse_with_champion(inputs))


def warehouse_with_champion(inputs: QueryInputs) -> Warehouse:
    """Create a temporary warehouse with a champion model trained on the input orders."""
    dataset, warehouse = _store_dataset(inputs)
    training.train_champion(dataset, warehouse)
    return warehouse


def _store_dataset(inputs: QueryInputs) -> tuple[DataFrame, Warehouse]:
    warehouse = Warehouse.temporary(inputs.spark)
    return build_churn_dataset(inputs.orders(), warehouse), warehouse
