"""Queries for order events, the customer state derived from them, and cadence segments."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.operators import events, segments
from lapsewise.operators.star import build_customer_dimension
from lapsewise.operators.state import (
    apply_increments,
    define_cadence_view,
    reconcile,
    compute_state_increments,
)
from lapsewise.plans.cadence import (
    GateCounts,
    QualityGateError,
    adopt_state,
    merge_archive,
    refresh_segments,
)
from lapsewise.plans.exporting import export_orders
from lapsewise.queries.inputs import QueryInputs
from lapsewise.schemas import GAP
from lapsewise.sources.topics import FolderTopic
from lapsewise.sources.warehouse import (
    CUSTOMER_STATE,
    DEAD_LETTERS,
    SEGMENT_SUMMARY,
    Warehouse,
)
from lapsewise.streaming.consumer import message_totals, start_consumer
from lapsewise.streaming.runner import await_job

log = logging.getLogger(__name__)


def order_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history as keyed JSON messages, then read them back and decode them."""
    topic = FolderTopic(Warehouse.temporary(spark).path("orders_topic"))
    export_orders(QueryInputs(spark, data_dir).orders(), topic)
    return events.decode_orders(topic.read(spark))


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order message's first validation error, or its typed fields if it is valid."""
    validated = QueryInputs(spark, data_dir).checked_messages()
    return validated.select("message_id", "raison", "user_id", "order_number", GAP)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose events reach the topic out of order, and how far they lag."""
    return events.summarise_late_events(QueryInputs(spark, data_dir).events())


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by day and reason, to identify when a producer broke."""
    return events.count_daily_rejects(QueryInputs(spark, data_dir).checked_messages())


def orders_to_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse orders that never reached the consumer intact, to repair its state."""
    inputs = QueryInputs(spark, data_dir)
    return events.find_unsent_orders(inputs.orders(), inputs.state(), inputs.events())


def customer_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored state month by month and return the rows written by each merge."""
    inputs = QueryInputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    adopt_state(inputs.state(), warehouse)
    return merge_archive(inputs.events(), warehouse)


def customer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean gap and segment, and register the ``client_cadence`` view."""
    return define_cadence_view(spark, f"parquet.`{data_dir}/cadence_state.parquet`")


def state_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stream state with the customer dimension to find lost, resent or unloaded orders."""
    inputs = QueryInputs(spark, data_dir)
    state = apply_increments(inputs.state(), compute_state_increments(inputs.events()))
    return reconcile(build_customer_dimension(inputs.orders()), state)


def segment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored state and summarise it by segment. Return no rows if validation fails."""
    inputs = QueryInputs(spark, data_dir)
    dead_letters = events.select_dead_letters(inputs.checked_messages())
    return _build_validated_summary(
        inputs.state(), dead_letters, Warehouse.temporary(spark)
    )


def orders_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order history through the export, consumer, quality gate and segment refresh."""
    warehouse = Warehouse.temporary(spark)
    topic = FolderTopic(warehouse.path("orders_topic"))
    export_orders(QueryInputs(spark, data_dir).orders(), topic)
    await_job(start_consumer(topic.stream(spark), warehouse))
    n_valid, _ = message_totals(warehouse)
    state, dead_letters = (
        warehouse.live(spec).read() for spec in (CUSTOMER_STATE, DEAD_LETTERS)
    )
    return (
        _build_validated_summary(state, dead_letters, warehouse)
        .withColumn("n_valid", lit(n_valid).cast("bigint"))
        .select("segment", "nb_clients", "n_tracked", "n_valid", "n_invalid")
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions after applying the topic's events to the stored state."""
    inputs = QueryInputs(spark, data_dir)
    return segments.compute_segment_transitions(
        inputs.state(), compute_state_increments(inputs.events())
    )


def segment_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild end-of-day snapshots of the segment summary, which the hourly job does not retain."""
    inputs = QueryInputs(spark, data_dir)
    return segments.compute_daily_segment_sizes(inputs.state(), inputs.events())


def segment_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-next-order curves by segment, including gaps beyond the churn threshold."""
    inputs = QueryInputs(spark, data_dir)
    return segments.compute_return_curves(inputs.state(), inputs.events())


def cadence_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of customers' mean cadence, to compare with the segment thresholds."""
    return segments.estimate_cadence_percentiles(QueryInputs(spark, data_dir).state())


def cadence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three segments to the data to find its natural cluster boundaries."""
    return segments.refit_segments(QueryInputs(spark, data_dir).state())


def _build_validated_summary(
    state: DataFrame, dead_letters: DataFrame, warehouse: Warehouse
) -> DataFrame:
    try:
        counts = refresh_segments(state, dead_letters, warehouse)
    except QualityGateError as exc:
        log.error("quality gate failed: %s", exc)
        counts = GateCounts(0, 0)
    columns = {
        name: lit(count).cast("bigint") for name, count in counts._asdict().items()
    }
    return (
        warehouse.live(SEGMENT_SUMMARY).read().drop("calcule_le").withColumns(columns)
    )
