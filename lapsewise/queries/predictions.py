"""Queries on past predictions: model evaluation and retention targeting."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.periods import utc_week
from lapsewise.operators import campaigns, evaluation
from lapsewise.queries.inputs import QueryInputs

_VERSION = ["model_version"]


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    metrics = evaluation.compute_ranking_metrics(
        QueryInputs(spark, data_dir).outcomes(), _VERSION
    )
    return metrics.drop("rappel_a_risque")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model version's weekly ROC AUC to within 0.005 in a single pass."""
    outcomes = (
        QueryInputs(spark, data_dir)
        .outcomes()
        .withColumn("week_start", utc_week("scored_at"))
    )
    return evaluation.compute_approx_auc(outcomes, [*_VERSION, "week_start"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by actual and predicted churn label for each model version."""
    return evaluation.compute_confusion_matrix(
        QueryInputs(spark, data_dir).outcomes(), _VERSION
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each model version."""
    return evaluation.compute_classification_report(
        QueryInputs(spark, data_dir).outcomes(), _VERSION
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged customers and true positives at each decision threshold, per model version."""
    return evaluation.compute_threshold_curve(
        QueryInputs(spark, data_dir).outcomes(), _VERSION
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed churn by risk decile, for campaign sizing."""
    return evaluation.compute_decile_lift(
        QueryInputs(spark, data_dir).outcomes(), _VERSION, "prediction_id"
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calibration metrics for each model version.

    Models trained on balanced classes tend to overestimate churn.
    """
    return evaluation.compute_calibration(
        QueryInputs(spark, data_dir).outcomes(), _VERSION
    )


def retention_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recommended action, based on their latest churn probability."""
    return campaigns.get_current_actions(
        QueryInputs(spark, data_dir).table("past_predictions")
    )


def retention_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 50 at-risk customers for the retention team to contact."""
    return campaigns.build_weekly_shortlist(
        QueryInputs(spark, data_dir).table("past_predictions")
    )
