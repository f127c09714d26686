"""Build cadence features and churn labels from the order history.

The label comes from the gap before a customer's last order and the features from earlier gaps,
which prevents label leakage. Every row with the customer's highest order number counts as a last
order, so ties and duplicates each produce a row.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
    when,
)

from lapsewise.functions.arithmetic import rounded_stddev, rounded_mean, total
from lapsewise.functions.rules import LAPSE_DAYS, lapse_label
from lapsewise.operators.skew import repeat_rows
from lapsewise.schemas import FEATURES, GAP, LABEL

# Minimum number of gaps a customer needs for meaningful cadence features.
MIN_GAPS = 2

_ORDER_BLOCK_BITS = 8


def filter_numbered_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null ``user_id`` and ``order_number``."""
    return orders.filter(col("user_id").isNotNull() & col("order_number").isNotNull())


def mark_last_orders(orders: DataFrame) -> DataFrame:
    """Return numbered orders with an ``is_last`` flag for each customer's highest order number.

    A window partitioned by customer would send all of a shared account's orders to one task. To
    avoid that skew, the maximum is aggregated and joined back on customer and order-number block:
    a typical history stays in one partition, while a very long one is spread across several. If
    duplicate order numbers still skew a block, adaptive query execution can split it.
    """
    numbered_orders = filter_numbered_orders(orders)
    max_order_numbers = numbered_orders.groupBy("user_id").agg(
        F.max("order_number").alias("last_no")
    )
    joined_df = numbered_orders.withColumn(
        "stretch", shiftright("order_number", _ORDER_BLOCK_BITS)
    ).join(
        max_order_numbers.withColumn(
            "stretch", shiftright("last_no", _ORDER_BLOCK_BITS)
        ),
        ["user_id", "stretch"],
        "left",
    )
    is_last = col("order_number").eqNullSafe(col("last_no"))
    return joined_df.select(*orders.columns, is_last.alias("is_last"))


def label_last_orders(orders: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Return each customer's last order and churn label, regardless of history length."""
    last_orders = mark_last_orders(orders).filter("is_last")
    return last_orders.select(
        "user_id",
        "order_id",
        col("order_number").alias("last_no"),
        col(GAP).alias("dernier_ecart"),
        lapse_label(col(GAP), lapse_days).alias(LABEL),
    )


def build_labelled_features(
    orders: DataFrame, lapse_days: int = LAPSE_DAYS, min_gaps: int = MIN_GAPS
) -> DataFrame:
    """Build the churn dataset: one row per last order, with five prior-gap features and a label."""
    is_last = col("is_last")
    label = lapse_label(col(GAP), lapse_days)
    last_orders_per_label = array(
        *[count_if(is_last & (label == value)) for value in (0, 1)]
    )
    customer_features = (
        mark_last_orders(orders)
        .withColumn("earlier_gap", when(~is_last, col(GAP)))
        .groupBy("user_id")
        .agg(
            *_cadence_features(col("earlier_gap")),
            last_orders_per_label.alias("per_label"),
        )
        .filter(col("nb_commandes") >= min_gaps)
        .select("user_id", *FEATURES, posexplode("per_label").alias(LABEL, "n_last"))
    )
    return repeat_rows(customer_features, "n_last").select("user_id", *FEATURES, LABEL)


def build_current_features(orders: DataFrame, min_gaps: int = MIN_GAPS) -> DataFrame:
    """Compute the five features over all of a customer's gaps, for predicting the next gap.

    Accepts orders or valid events, as batch or streaming input.
    """
    return (
        filter_numbered_orders(orders)
        .groupBy("user_id")
        .agg(*_cadence_features(col(GAP)))
        .filter(col("nb_commandes") >= min_gaps)
    )


def filter_complete_rows(dataset: DataFrame) -> DataFrame:
    """Drop rows with a missing feature or label."""
    return dataset.dropna(subset=[*FEATURES, LABEL])


def label_sensitivity(
    orders: DataFrame,
    lapse_days: Sequence[int] = (14, 21, 28, 30),
    min_gaps: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compute the dataset size and churn rate for each parameter combination in a single pass."""
    is_last, gap = col("is_last"), col(GAP)
    customer_stats = (
        mark_last_orders(orders)
        .groupBy("user_id")
        .agg(
            count(when(~is_last, gap)).alias("n_gaps"),
            count_if(is_last).alias("n_last"),
            *[
                count_if(is_last & (gap >= days)).alias(f"lapsed_{days}")
                for days in lapse_days
            ],
        )
    )

    def aggregate_scenario(days: int, gaps: int) -> Column:
        has_enough_gaps = col("n_gaps") >= gaps
        return struct(
            lit(days).alias("lapse_days"),
            lit(gaps).alias("min_gaps"),
            total(when(has_enough_gaps, col("n_last"))).alias("n_rows"),
            total(when(has_enough_gaps, col(f"lapsed_{days}"))).alias("n_churn"),
        )

    scenarios = array(
        *[
            aggregate_scenario(days, gaps)
            for days, gaps in product(lapse_days, min_gaps)
        ]
    )
    scenarios_df = customer_stats.agg(scenarios.alias("outcomes")).select(
        inline("outcomes")
    )
    return scenarios_df.withColumn("churn_rate", try_divide("n_churn", "n_rows"))


def _cadence_features(gap: Column) -> list[Column]:
    agg_exprs = (
        count(gap),
        rounded_mean(gap, 2),
        rounded_stddev(gap, 2),
        F.max(gap).cast("double"),
        F.min(gap).cast("double"),
    )
    return [expr.alias(name) for expr, name in zip(agg_exprs, FEATURES)]
