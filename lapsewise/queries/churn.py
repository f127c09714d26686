"""Queries for the churn dataset and its exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.operators import exploration, features
from lapsewise.plans.building import build_churn_dataset
from lapsewise.plans.reporting import explore
from lapsewise.queries.inputs import QueryInputs
from lapsewise.sources.warehouse import Warehouse


def churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build churn labels from each customer's last order gap, with features from earlier orders."""
    return build_churn_dataset(
        QueryInputs(spark, data_dir).orders(), Warehouse.temporary(spark)
    )


def last_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn labels for all customers, even those with too little history for the model."""
    return features.label_last_orders(QueryInputs(spark, data_dir).orders())


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five features over each customer's full history, to predict their next gap."""
    return features.build_current_features(QueryInputs(spark, data_dir).orders())


def churn_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dataset size and churn rate vary with the churn threshold and minimum history."""
    return features.label_sensitivity(QueryInputs(spark, data_dir).orders())


def churn_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's size, class balance and each feature's correlation with churn."""
    warehouse = Warehouse.temporary(spark)
    dataset = build_churn_dataset(QueryInputs(spark, data_dir).orders(), warehouse)
    return explore(dataset, warehouse).statistics


def cadence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cadence density for retained and churned customers, to check class separation."""
    return exploration.class_histogram(QueryInputs(spark, data_dir).dataset())


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate per cadence segment, the rule-based baseline for the model."""
    return exploration.churn_per_segment(QueryInputs(spark, data_dir).dataset())


def churn_by_first_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which aisles in a customer's first order are associated with retention or churn."""
    inputs = QueryInputs(spark, data_dir)
    return exploration.churn_per_first_aisle(
        inputs.dataset(), inputs.facts(), inputs.catalogue()
    )


def segment_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers in each segment went on to churn at their next order."""
    return exploration.segment_backtest(QueryInputs(spark, data_dir).orders())


def order_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention and drop-off by order number."""
    return exploration.retention_curve(QueryInputs(spark, data_dir).orders())
