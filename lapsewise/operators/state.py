"""Running cadence state per customer: order count, max order number, and sum and count of gaps.

Merging a customer's states is commutative and associative, so events can be applied in batches of
any size and late events are always accepted. Redelivered events are not deduplicated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, row_number, when

from lapsewise.functions.arithmetic import rounded_ratio, total
from lapsewise.functions.rules import (
    SEGMENT_LIMITS,
    SEGMENTS,
    STATE_AGGREGATIONS,
    cadence_segment,
)
from lapsewise.schemas import GAP

CADENCE_VIEW = "client_cadence"

_DAYS_TYPE = "decimal(28,6)"


def compute_state_increments(events: DataFrame, *period_cols: Column) -> DataFrame:
    """Aggregate valid events into per-customer state increments, optionally grouped by period."""
    return events.groupBy(*period_cols, "user_id").agg(
        count("*").alias("nb_commandes"),
        F.max("order_number").alias("derniere_order_number"),
        total(col(GAP)).alias("somme_jours"),
        count(GAP).alias("nb_intervalles"),
        F.max("received_at").alias("derniere_maj"),
    )


def apply_increments(state: DataFrame, increments: DataFrame) -> DataFrame:
    """Merge the increments into the state; new customers start from zero."""
    agg_exprs = [
        agg_fn(name).alias(name) for name, agg_fn in STATE_AGGREGATIONS.items()
    ]
    merged = state.unionByName(increments).groupBy("user_id").agg(*agg_exprs)
    return merged.withColumn("somme_jours", col("somme_jours").cast(_DAYS_TYPE))


def compute_state_changes(
    state: DataFrame, increments: DataFrame, period_col: str
) -> DataFrame:
    """Return each customer's state after every period they were active in, as an insert or update.

    The window processes one row per customer and period, regardless of event volume.
    """
    running_window = (
        Window.partitionBy("user_id")
        .orderBy(asc_nulls_first(period_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    change_type = when(row_number().over(running_window) == 1, "insert").otherwise(
        "update"
    )
    return (
        state.unionByName(increments, allowMissingColumns=True)
        .select(
            period_col,
            "user_id",
            change_type.alias("change_type"),
            *[
                agg_fn(name).over(running_window).alias(name)
                for name, agg_fn in STATE_AGGREGATIONS.items()
            ],
        )
        .filter(col(period_col).isNotNull())
        .withColumn("somme_jours", col("somme_jours").cast(_DAYS_TYPE))
    )


def state_segment() -> Column:
    """Return the cadence segment of a state row, or null if the customer has no gaps yet."""
    return cadence_segment(col("somme_jours"), col("nb_intervalles"))


def define_cadence_view(spark: SparkSession, state_table: str) -> DataFrame:
    """Create a human-readable temporary view of the state and return it as a DataFrame.

    The view is stored as SQL text and resolved on each use, so it reflects later state changes.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {CADENCE_VIEW} AS {build_cadence_query(state_table)}"
    )
    return spark.sql(build_cadence_query(state_table))


def build_cadence_query(state_table: str) -> str:
    """Build the cadence view's SQL over ``state_table``. Segments use the unrounded mean."""
    (frequent, regular, at_risk), (lower, upper) = SEGMENTS, SEGMENT_LIMITS
    return f"""
        SELECT user_id, nb_commandes, derniere_order_number,
               double(round(try_divide(somme_jours, nb_intervalles), 1)) AS cadence_moy_jours,
               CASE WHEN nb_intervalles <= 0 THEN NULL
                    WHEN somme_jours <= {lower} * nb_intervalles THEN '{frequent}'
                    WHEN somme_jours <= {upper} * nb_intervalles THEN '{regular}'
                    ELSE '{at_risk}' END AS segment,
               derniere_maj
        FROM {state_table}
    """


def reconcile(customers: DataFrame, state: DataFrame) -> DataFrame:
    """Compare the customer dimension with the streaming state and add a status per customer."""
    warehouse = customers.filter(col("user_id").isNotNull()).select(
        "user_id",
        col("nb_commandes").alias("nb_warehouse"),
        col("cadence_moy_jours").alias("cadence_warehouse"),
    )
    stream = state.select(
        "user_id",
        col("nb_commandes").alias("nb_stream"),
        rounded_ratio(col("somme_jours"), col("nb_intervalles"), 1).alias(
            "cadence_stream"
        ),
    )
    warehouse_count = col("nb_warehouse")
    stream_count = col("nb_stream")
    same_cadence = col("cadence_warehouse").eqNullSafe(col("cadence_stream"))
    status = (
        when(stream_count.isNull(), "warehouse_only")
        .when(warehouse_count.isNull(), "stream_only")
        .when((warehouse_count == stream_count) & same_cadence, "equal")
        .otherwise("differs")
    )
    return warehouse.join(stream, "user_id", "full").select(
        "user_id",
        warehouse_count,
        stream_count,
        "cadence_warehouse",
        "cadence_stream",
        status.alias("status"),
    )
