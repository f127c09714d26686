"""Build retention actions and customer shortlists from logged churn predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from lapsewise.functions.periods import utc_week
from lapsewise.functions.rules import (
    RISK_THRESHOLD,
    is_probability,
    retention_response_columns,
)
from lapsewise.operators.skew import top_n_per_group


def get_current_actions(predictions: DataFrame) -> DataFrame:
    """Return the recommended action for each customer, based on their latest prediction."""
    latest = _get_latest_predictions(predictions)
    return latest.select(
        "user_id", "prediction_id", *retention_response_columns(col("proba"))
    )


def build_weekly_shortlist(predictions: DataFrame, size: int = 50) -> DataFrame:
    """Return each week's top ``size`` at-risk customers by their latest probability that week."""
    latest = _get_latest_predictions(
        predictions, utc_week("scored_at").alias("week_start")
    )
    at_risk = latest.filter(col("proba") >= RISK_THRESHOLD)
    ranked = top_n_per_group(
        at_risk, ["week_start"], [desc("proba"), "user_id"], size, "risk_rank"
    )
    return ranked.select("week_start", "risk_rank", "user_id", "proba")


def _get_latest_predictions(predictions: DataFrame, *period_cols: Column) -> DataFrame:
    latest = F.max(struct("scored_at", "prediction_id", "proba"))
    return (
        predictions.filter(col("user_id").isNotNull() & is_probability(col("proba")))
        .groupBy(*period_cols, "user_id")
        .agg(
            latest["prediction_id"].alias("prediction_id"),
            latest["proba"].alias("proba"),
        )
    )
