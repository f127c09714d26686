"""Stateful summaries of the order topic: hourly traffic, unique orders and model features.

There is no watermark, because no message is too late to count. Each micro-batch writes the full
new value of the keys that it touched, so writing it twice does no harm.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewise.functions.periods import utc_hour
from lapsewise.operators.events import (
    validate_messages,
    message_counts,
    unique_orders,
    select_valid_events,
)
from lapsewise.operators.features import build_current_features
from lapsewise.schemas import FEATURE_SCHEMA, GAP, GAP_TYPE
from lapsewise.sources.live_table import BatchMark, TableSpec
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import start_job

HOURLY_TRAFFIC = TableSpec(
    "hourly_traffic",
    "hour_start timestamp, n_valid bigint, n_invalid bigint, "
    "total_valid bigint, total_invalid bigint",
)
UNIQUE_ORDERS = TableSpec(
    "unique_orders",
    "user_id bigint, order_number bigint, message_id bigint, received_at timestamp, "
    f"{GAP} {GAP_TYPE}, n_copies bigint",
    keys=("user_id", "order_number"),
)
LIVE_FEATURES = TableSpec(
    "model_features", f"user_id bigint, {FEATURE_SCHEMA}", keys=("user_id",)
)


def start_hourly_traffic(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of valid and invalid messages, with running totals."""
    hourly_counts = (
        validate_messages(messages)
        .groupBy(utc_hour("received_at").alias("hour_start"))
        .agg(*message_counts())
    )

    def write_traffic(batch: DataFrame, _: BatchMark) -> None:
        # An unpartitioned window is safe: there is one row per hour regardless of message volume.
        running_window = Window.orderBy("hour_start")
        totals = {
            f"total_{status}": F.sum(f"n_{status}").over(running_window)
            for status in ("valid", "invalid")
        }
        warehouse.live(HOURLY_TRAFFIC).replace(batch.withColumns(totals))

    return start_job(
        hourly_counts,
        warehouse.checkpoint(HOURLY_TRAFFIC.name),
        write_traffic,
        "complete",
        every,
    )


def start_unique_orders(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate orders, keeping the earliest message and the occurrence count for each."""
    orders = unique_orders(select_valid_events(validate_messages(messages)))
    return start_upserts(orders, UNIQUE_ORDERS, warehouse, every)


def start_features(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the five model features for each customer with enough inter-order gaps."""
    features = build_current_features(select_valid_events(validate_messages(messages)))
    return start_upserts(features, LIVE_FEATURES, warehouse, every)


def start_upserts(
    aggregation: DataFrame, spec: TableSpec, warehouse: Warehouse, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation into a keyed table, writing only the updated keys."""
    table = warehouse.live(spec)
    checkpoint = warehouse.checkpoint(spec.name)
    return start_job(
        aggregation, checkpoint, lambda batch, _: table.write(batch), "update", every
    )
