"""Warehouse reports: dataset exploration, feature drift, model promotion history and deliveries."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from lapsewise.functions.arithmetic import total
from lapsewise.functions.periods import utc_month
from lapsewise.operators.drift import Baseline, compute_feature_drift
from lapsewise.operators.exploration import (
    CORRELATION_PREFIX,
    class_histogram,
    dataset_statistics,
)
from lapsewise.operators.promotion import TOLERANCE, replay_promotions
from lapsewise.operators.star import CUSTOMER_DIMENSION, FACT_TABLE, PRODUCT_DIMENSION
from lapsewise.plans.building import read_delivered_rows
from lapsewise.runtime.concurrency import run_concurrently
from lapsewise.runtime.scratch import materialize, materialize_with_size_stats
from lapsewise.schemas import FEATURES, LABEL, ORDERS
from lapsewise.sources.reports import append_decisions, write_drift_report
from lapsewise.sources.warehouse import CHURN_DATASET, MART, ML, REPORTS, Warehouse

log = logging.getLogger(__name__)

DRIFT_REPORT = "drift_report.json"

_PREVIEW_ROWS = 5


class ExplorationResult(NamedTuple):
    """The stored results of ``explore``."""

    preview: DataFrame
    statistics: DataFrame
    histogram: DataFrame


def explore(dataset: DataFrame, warehouse: Warehouse) -> ExplorationResult:
    """Write a preview, summary statistics and a per-class histogram for a stored dataset.

    The statistics end with each feature's correlation with churn, in ascending order.
    """
    is_correlation = col("statistic").startswith(CORRELATION_PREFIX)
    statistics = dataset_statistics(dataset).orderBy(
        is_correlation, asc_nulls_last("amount")
    )
    preview = dataset.orderBy(*dataset.columns).limit(_PREVIEW_ROWS)
    writes = [
        lambda: warehouse.replace(REPORTS, "dataset_preview", preview),
        lambda: warehouse.replace(REPORTS, "dataset_statistics", statistics),
        lambda: warehouse.replace(
            REPORTS, "cadence_histogram", class_histogram(dataset)
        ),
    ]
    result = ExplorationResult(*run_concurrently(warehouse.spark, writes))
    if log.isEnabledFor(logging.INFO):
        log.info("first rows:\n%s", result.preview.toPandas().to_string(index=False))
        log.info("statistics:\n%s", result.statistics.toPandas().to_string(index=False))
    return result


def report_drift(
    dataset: DataFrame, current_features: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compare current features with a stored dataset and overwrite the drift report.

    The report is advisory and does not trigger retraining.
    """
    drift = materialize(
        compute_feature_drift(Baseline.of(dataset, FEATURES), current_features)
    )
    drift_rows = sorted(drift.collect(), key=lambda row: FEATURES.index(row.feature))
    write_drift_report(
        warehouse.spark, drift_rows, warehouse.path(REPORTS, DRIFT_REPORT)
    )
    log.info(
        "drift is %s: %s", drift_rows[0].derive_globale, drift_rows[0].recommandation
    )
    return drift


def log_promotions(
    runs: DataFrame,
    warehouse: Warehouse,
    tolerance: float = TOLERANCE,
    by_month: bool = False,
) -> DataFrame:
    """Evaluate training runs for promotion and append each decision to the log.

    ``by_month`` appends one UTC month at a time, oldest first, to simulate a monthly schedule.
    """
    decisions = materialize(
        replay_promotions(runs, {"logged": tolerance}).drop("policy")
    )
    batches, month = [decisions], utc_month("run_at")
    if by_month and (months := sorted(decisions.select(month).distinct().collect())):
        batches = [decisions.where(month == row[0]) for row in months]
    for batch in batches:
        append_decisions(batch, warehouse.path(REPORTS))
    return decisions


def report_delivery_impact(warehouse: Warehouse) -> DataFrame:
    """Return each customer's count of orders added by deliveries, mart metrics and churn label."""
    customers, facts, catalogue = (
        warehouse.read(MART, name)
        for name in (CUSTOMER_DIMENSION, FACT_TABLE, PRODUCT_DIMENSION)
    )
    listing_counts = catalogue.groupBy("product_id").agg(count("*").alias("listings"))
    # A fact row with a product is one purchase, unless its dimension row is missing or duplicated.
    sold_products = facts.select("product_id").dropna().distinct()
    missing_or_duplicate = (
        sold_products.join(listing_counts, "product_id", "left")
        .fillna(0)
        .where("listings <> 1")
    )
    n_purchases = count("product_id") + total(col("listings") - 1)
    purchase_counts = (
        facts.join(
            materialize_with_size_stats(missing_or_duplicate), "product_id", "left"
        )
        .groupBy("user_id")
        .agg(count("*").alias("n_fact_rows"), n_purchases.alias("n_purchases"))
    )
    new_order_counts = read_delivered_rows(warehouse, ORDERS).groupBy("user_id").count()
    labels = (
        warehouse.read(ML, CHURN_DATASET)
        .groupBy("user_id")
        .agg(F.max(LABEL).alias(LABEL))
    )
    report = customers.dropna(subset="user_id")
    for metrics in (
        new_order_counts.withColumnRenamed("count", "n_new_orders"),
        purchase_counts,
        labels,
    ):
        report = report.join(metrics, "user_id", "left")
    count_cols = ["n_fact_rows", "n_purchases"]
    return report.fillna(0, ["n_new_orders", *count_cols]).select(
        "user_id",
        "n_new_orders",
        "nb_commandes",
        "cadence_moy_jours",
        *count_cols,
        LABEL,
    )
