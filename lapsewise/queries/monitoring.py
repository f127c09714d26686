"""Model monitoring queries: request validation, drift detection and promotion decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.operators import drift, promotion
from lapsewise.plans.building import build_churn_dataset
from lapsewise.plans.reporting import log_promotions, report_drift
from lapsewise.queries.inputs import QueryInputs
from lapsewise.schemas import FEATURES
from lapsewise.sources.reports import read_decisions
from lapsewise.sources.warehouse import REPORTS, Warehouse


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring request's first validation error, or its five typed features if valid."""
    return (
        QueryInputs(spark, data_dir)
        .checked_requests()
        .select("request_id", "problem", *FEATURES)
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift between the training data and requests, with a recommended action."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    dataset = build_churn_dataset(inputs.orders(), warehouse)
    return report_drift(dataset, inputs.requests(), warehouse)


def drift_bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of baseline and request rows in each baseline decile, per feature."""
    inputs = QueryInputs(spark, data_dir)
    return drift.compute_bin_shares(
        drift.Baseline.of(inputs.stored_dataset(), FEATURES), inputs.requests()
    )


def drift_verdict_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift level for each month of requests, to show when retraining became advisable."""
    inputs = QueryInputs(spark, data_dir)
    baseline = drift.Baseline.of(inputs.stored_dataset(), FEATURES)
    return drift.compute_monthly_drift(baseline, inputs.requests())


def drift_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift (PSI) over approximate deciles to avoid sorting a very large baseline."""
    inputs = QueryInputs(spark, data_dir)
    return drift.compute_approx_drift(
        inputs.stored_dataset(), inputs.requests(), FEATURES
    )


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests outside the range of the training data, per feature."""
    inputs = QueryInputs(spark, data_dir)
    return drift.count_out_of_range(inputs.dataset(), inputs.requests(), FEATURES)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction drift and the share of predictions flagged at risk, by month."""
    return drift.compute_monthly_score_drift(
        QueryInputs(spark, data_dir).table("past_predictions")
    )


def recorded_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the AUC from each run's metrics JSON, for comparison with later challengers."""
    runs = QueryInputs(spark, data_dir).table("training_runs")
    metric = promotion.extract_auc_metric(col("metrics_json"))
    return runs.select("run_id", metric.alias("metric")).select("run_id", "metric.*")


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each model's runs in order and log whether each challenger replaces the champion."""
    runs = QueryInputs(spark, data_dir).table("training_runs")
    return log_promotions(runs, Warehouse.temporary(spark)).drop(
        "run_at", "data_source"
    )


def promotion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log promotion decisions by month and read them back in chronological order per model."""
    warehouse = Warehouse.temporary(spark)
    log_promotions(
        QueryInputs(spark, data_dir).table("training_runs"), warehouse, by_month=True
    )
    return read_decisions(spark, warehouse.path(REPORTS))


def champion_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's drop from the best promoted AUC, with and without a tolerance."""
    runs = QueryInputs(spark, data_dir).table("training_runs")
    return promotion.compute_champion_degradation(
        promotion.replay_promotions(runs, promotion.POLICIES)
    )
