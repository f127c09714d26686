"""Detection of inactivity periods: thirty days or more without an order from a customer.

Events are bucketed into periods as long as the inactivity threshold. No qualifying gap fits within
one bucket, so a customer's first and last timestamps per bucket are enough to find every gap. This
keeps about twelve rows per customer per year, regardless of event volume or arrival order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lapsewise.functions.periods import SECONDS_PER_DAY, period_number
from lapsewise.functions.rules import LAPSE_DAYS

INACTIVITY_SECONDS = LAPSE_DAYS * SECONDS_PER_DAY
INACTIVITY_MICROS = INACTIVITY_SECONDS * 10**6


def compute_activity_spans(events: DataFrame) -> DataFrame:
    """Return the first and last event timestamps, in microseconds, per customer and period."""
    received_micros = unix_micros("received_at")
    period = period_number("received_at", INACTIVITY_SECONDS).alias("period")
    return events.groupBy("user_id", period).agg(
        F.min(received_micros).alias("first_seen"),
        F.max(received_micros).alias("last_seen"),
    )


def merge_spans(existing_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Merge existing and new activity spans into one span per customer and period."""
    return (
        existing_spans.unionByName(new_spans)
        .groupBy("user_id", "period")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_inactivity_periods(spans: DataFrame, now_micros: int) -> DataFrame:
    """Return an array of inactivity periods for each customer, as of ``now_micros``."""
    last_seen = col("last_seen")
    next_seen = col("next_seen")
    inactivity_period = struct(
        timestamp_micros(last_seen).alias("silent_since"),
        timestamp_micros(last_seen + INACTIVITY_MICROS).alias("lapsed_at"),
        timestamp_micros(next_seen).alias("returned_at"),
    )
    meets_threshold = (
        coalesce(next_seen, lit(now_micros)) - last_seen >= INACTIVITY_MICROS
    )
    customer_window = Window.partitionBy("user_id").orderBy("period")
    return (
        spans.withColumn("next_seen", lead("first_seen").over(customer_window))
        .groupBy("user_id")
        .agg(collect_list(when(meets_threshold, inactivity_period)).alias("silences"))
    )
