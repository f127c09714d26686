"""Batch scoring with the saved champion model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lapsewise.functions.rules import RISK_THRESHOLD, retention_response_columns
from lapsewise.models.insight import explain
from lapsewise.operators.features import build_current_features
from lapsewise.operators.requests import validate_requests
from lapsewise.sources.warehouse import ML, Warehouse


def score_and_store_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store one response per request. Invalid requests are rejected and get no recommendation."""
    model = warehouse.models().load()
    is_valid = col("problem").isNull()
    # Score rejected requests with zero-filled features and discard the result, to use a single pass.
    scored = model.score(validate_requests(requests).fillna(0, list(model.features)))
    response_cols = retention_response_columns(when(is_valid, col("proba")))
    responses = scored.select("request_id", is_valid.alias("accepted"), *response_cols)
    return warehouse.replace(ML, "request_answers", responses)


def score_customers(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the risk table with each customer's features, churn probability and action."""
    predictions = warehouse.models().load().advise(build_current_features(orders))
    return warehouse.replace(ML, "customer_risk", predictions)


def explain_risks(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the table of feature contributions for each at-risk customer."""
    model_store = warehouse.models()
    champion_dir = model_store.champion_folder()
    model = model_store.load(champion_dir)
    nodes = model_store.nodes(champion_dir)
    explanations = explain(model, nodes, build_current_features(orders), RISK_THRESHOLD)
    return warehouse.replace(ML, "risk_explanations", explanations)
