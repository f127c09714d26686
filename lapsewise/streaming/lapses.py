"""Customer inactivity alerts, closed when the customer orders again.

The current time is the latest ``received_at`` seen on the topic (the high-water mark), so a replay
raises the same alerts as the live run. An alert invalidated by a late message is retracted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from lapsewise.operators.events import validate_messages, select_valid_events
from lapsewise.operators.silences import (
    INACTIVITY_MICROS,
    compute_activity_spans,
    merge_spans,
    find_inactivity_periods,
)
from lapsewise.sources.live_table import BatchMark, TableSpec
from lapsewise.sources.warehouse import Warehouse
from lapsewise.streaming.runner import cached, start_job

ACTIVITY = TableSpec(
    "customer_activity",
    "user_id bigint, period bigint, first_seen bigint, last_seen bigint",
    keys=("user_id", "period"),
    combine={"first_seen": F.min, "last_seen": F.max},
    partition_by=("period",),
)
ALERTS = TableSpec(
    "lapse_alerts",
    "user_id bigint, "
    "silences array<struct<silent_since: timestamp, lapsed_at: timestamp, returned_at: timestamp>>",
    keys=("user_id",),
)


def start_lapse_alerts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the lapse alerts incrementally.

    Each micro-batch recomputes only its own customers and those who reached thirty days of
    inactivity since the previous batch. The high-water mark is stored with the activity table,
    which is partitioned by period so that finding newly lapsed customers scans a partition or two.
    """
    activity = warehouse.live(ACTIVITY)
    alerts = warehouse.live(ALERTS)

    def recompute_alerts(spans: DataFrame, previous_ts: int, current_ts: int) -> None:
        cutoffs = previous_ts - INACTIVITY_MICROS, current_ts - INACTIVITY_MICROS
        periods = [cutoff // INACTIVITY_MICROS for cutoff in cutoffs]
        is_expiring = col("period").between(*periods) & col("last_seen").between(
            *cutoffs
        )
        expiring_spans = activity.read_unmerged().filter(is_expiring)
        with cached(
            spans.unionByName(expiring_spans).select("user_id")
        ) as affected_customers:
            # Materialize the cache so Spark knows its size and can avoid shuffling the whole table.
            affected_customers.count()
            alerts.write(
                find_inactivity_periods(
                    merge_spans(activity.read(affected_customers), spans), current_ts
                )
            )

    def process_batch(events: DataFrame, _: BatchMark) -> None:
        with cached(compute_activity_spans(events)) as spans:
            previous_ts, current_ts = (
                activity.note(),
                spans.agg(F.max("last_seen")).first()[0],
            )
            if current_ts is None:
                return
            if previous_ts is None:
                alerts.write(find_inactivity_periods(spans, current_ts))
            else:
                current_ts = max(current_ts, previous_ts)
                recompute_alerts(spans, previous_ts, current_ts)
            # Advance the high-water mark last, so a replayed batch recomputes the same customers.
            activity.write(spans, note=current_ts)

    events = select_valid_events(validate_messages(messages)).select(
        "user_id", "received_at"
    )
    return start_job(
        events, warehouse.checkpoint(ALERTS.name), process_batch, "append", every
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return one row per alert; ``returned_at`` is null for open alerts."""
    return warehouse.live(ALERTS).read().select("user_id", inline("silences"))
