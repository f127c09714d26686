"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.plans.building import build_churn_dataset
from lapsewise.plans.cadence import adopt_state
from lapsewise.queries.inputs import QueryInputs
from lapsewise.queries.modelling import warehouse_with_champion
from lapsewise.sources.warehouse import (
    CUSTOMER_STATE,
    DEAD_LETTERS,
    SEGMENT_SUMMARY,
    Warehouse,
)
from lapsewise.streaming import consumer, drift, lapses, orders, scoring
from lapsewise.streaming.runner import await_job


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order topic into the customer state table, quarantining invalid messages."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    adopt_state(inputs.state(), warehouse)
    await_job(consumer.start_consumer(inputs.stream("order_messages"), warehouse))
    return warehouse.live(CUSTOMER_STATE).read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected order message with its rejection reason and payload."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    handlers = [consumer.quarantine]
    await_job(
        consumer.start_consumer(
            inputs.stream("order_messages"), warehouse, duties=handlers
        )
    )
    return warehouse.live(DEAD_LETTERS).read()


def stream_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts per segment, updated every micro-batch instead of hourly."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    adopt_state(inputs.state(), warehouse)
    handlers = [consumer.update_state_and_summary]
    await_job(
        consumer.start_consumer(
            inputs.stream("order_messages"), warehouse, duties=handlers
        )
    )
    return warehouse.live(SEGMENT_SUMMARY).read().drop("calcule_le")


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of accepted and rejected messages, with running totals."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_job(orders.start_hourly_traffic(inputs.stream("order_messages"), warehouse))
    return warehouse.live(orders.HOURLY_TRAFFIC).read()


def stream_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five model features per customer, which cadence state alone cannot provide."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_job(orders.start_features(inputs.stream("order_messages"), warehouse))
    return warehouse.live(orders.LIVE_FEATURES).read()


def stream_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders and count their copies, since duplicates inflate the cadence state."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_job(orders.start_unique_orders(inputs.stream("order_messages"), warehouse))
    return warehouse.live(orders.UNIQUE_ORDERS).read()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per inactive period of 30 days or more, closed by the next order."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_job(lapses.start_lapse_alerts(inputs.stream("order_messages"), warehouse))
    return lapses.read_alerts(warehouse)


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then score prediction requests as they arrive."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = warehouse_with_champion(inputs)
    await_job(
        scoring.start_request_scoring(inputs.stream("predict_requests"), warehouse)
    )
    return warehouse.live(scoring.RESPONSES).read()


def stream_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then upsert each customer's churn probability and action as orders arrive."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = warehouse_with_champion(inputs)
    await_job(scoring.start_customer_risk(inputs.stream("order_messages"), warehouse))
    return warehouse.live(scoring.LIVE_RISK).read()


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly drift per feature between incoming requests and the training data."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    build_churn_dataset(inputs.orders(), warehouse)
    await_job(drift.start_drift_monitor(inputs.stream("predict_requests"), warehouse))
    return warehouse.live(drift.WEEKLY_DRIFT).read()
