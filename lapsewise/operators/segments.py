"""Cadence segment sizes, transitions and boundaries."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    percentile_approx,
    posexplode,
    product,
    when,
    zeroifnull,
)

from lapsewise.functions.periods import utc_date
from lapsewise.functions.rules import SEGMENTS, cadence_segment
from lapsewise.operators.state import compute_state_increments, state_segment
from lapsewise.runtime.scratch import materialize

NO_SEGMENT, ABSENT = "none", "absent"


def get_customer_segments(state: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``segment`` for every customer who has a segment."""
    with_gaps = state.filter(col("nb_intervalles") > 0)
    return with_gaps.select("user_id", state_segment().alias("segment"))


def compute_segment_sizes(state: DataFrame) -> DataFrame:
    """Count customers per segment, omitting empty segments."""
    return (
        get_customer_segments(state)
        .groupBy("segment")
        .agg(count("*").alias("nb_clients"))
    )


def compute_segment_transitions(state: DataFrame, increments: DataFrame) -> DataFrame:
    """Count customers by segment before and after the increments, with source segment shares."""
    days = col("somme_jours")
    gaps = col("nb_intervalles")
    deltas = increments.select(
        "user_id", days.alias("added_days"), gaps.alias("added_gaps")
    )
    segment_before = coalesce(
        state_segment(), when(gaps.isNull(), ABSENT).otherwise(NO_SEGMENT)
    )
    segment_after = cadence_segment(
        zeroifnull(days) + zeroifnull("added_days"),
        zeroifnull(gaps) + zeroifnull("added_gaps"),
    )
    source_segment_size = F.sum("nb_clients").over(Window.partitionBy("segment_before"))
    return (
        state.join(deltas, "user_id", "full")
        .groupBy(
            segment_before.alias("segment_before"),
            coalesce(segment_after, lit(NO_SEGMENT)).alias("segment_after"),
        )
        .agg(count("*").alias("nb_clients"))
        .withColumn("share", col("nb_clients") / source_segment_size)
    )


def compute_daily_segment_sizes(state: DataFrame, events: DataFrame) -> DataFrame:
    """Count customers per segment at the end of each day that has events.

    Sizes are a cumulative sum of daily entries minus exits, so the cost scales with the number of
    active customer-days rather than customers times days.
    """
    days = col("somme_jours")
    gaps = col("nb_intervalles")
    daily_increments = compute_state_increments(
        events, utc_date("received_at").alias("as_of")
    )
    customer_window = Window.partitionBy("user_id").orderBy(asc_nulls_first("as_of"))
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    transitions = (
        state.unionByName(daily_increments, allowMissingColumns=True)
        .withColumns(
            {
                "all_days": F.sum(days).over(running_window),
                "all_gaps": F.sum(gaps).over(running_window),
            }
        )
        .select(
            "as_of",
            cadence_segment(col("all_days") - days, col("all_gaps") - gaps).alias(
                "left"
            ),
            cadence_segment(col("all_days"), col("all_gaps")).alias("entered"),
        )
    )
    net_changes = [
        (count_if(col("entered") == name) - count_if(col("left") == name)).alias(name)
        for name in SEGMENTS
    ]
    size = F.sum("net").over(
        Window.partitionBy("segment").orderBy(asc_nulls_first("as_of"))
    )
    return (
        transitions.groupBy("as_of")
        .agg(*net_changes)
        .unpivot("as_of", list(SEGMENTS), "segment", "net")
        .select("as_of", "segment", size.alias("nb_clients"))
        .filter(col("as_of").isNotNull() & (col("nb_clients") > 0))
    )


def compute_return_curves(state: DataFrame, events: DataFrame) -> DataFrame:
    """Compute survival curves per segment: the share still inactive N days after an order day.

    Reported gaps are mostly capped at the lapse threshold, so only receipt timestamps reveal later
    returns. Intervals still open on the last day are right-censored (Kaplan and Meier, 1958).
    Orders are deduplicated to their first receipt date, so a redelivered message does not count as
    a return. Every window partition has at most one row per day.
    """
    day = utc_date("received_at")
    active_days = materialize(
        events.groupBy("user_id", "order_number")
        .agg(F.min(day).alias("day"), F.max(day).alias("last_copy"))
        .groupBy("user_id", "day")
        .agg(F.max("last_copy").alias("last_copy"))
    )
    last_day = active_days.agg(F.max("last_copy")).scalar()
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    duration_counts = (
        active_days.withColumn("back_on", next_day)
        .join(get_customer_segments(state), "user_id", "left")
        .fillna(NO_SEGMENT, "segment")
        .withColumn("days", datediff(coalesce("back_on", last_day), "day"))
        .groupBy("segment", "days")
        .agg(count("*").alias("n_ended"), count("back_on").alias("n_returned"))
    )
    segment_window = Window.partitionBy("segment")
    survival_rate = 1 - col("n_returned") / col("n_waiting")
    return (
        duration_counts.withColumn(
            "n_waiting", F.sum("n_ended").over(segment_window.orderBy(desc("days")))
        )
        .withColumn(
            "still_silent", product(survival_rate).over(segment_window.orderBy("days"))
        )
        .filter(col("n_returned") > 0)
        .select("segment", "days", "n_waiting", "n_returned", "still_silent")
    )


def estimate_cadence_percentiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles 1 to 99 of mean cadence, with rank error at most ``1 / accuracy``."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    percentiles = _compute_cadences(state).agg(
        percentile_approx("cadence", probabilities, accuracy).alias("cadences"),
        count("*").alias("nb_clients"),
    )
    exploded = percentiles.select(
        posexplode("cadences").alias("position", "cadence"), "nb_clients"
    )
    return exploded.select((col("position") + 1).alias("pct"), "cadence", "nb_clients")


def refit_segments(state: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Run one-dimensional k-means on cadence, initialized from the fixed segments.

    Each iteration is one aggregation over the distinct cadences. In one dimension, clusters are
    intervals, so unchanged cluster sizes imply convergence.
    """
    points = materialize(_compute_cadences(state).groupBy("segment", "cadence").count())
    weight = F.sum("count")
    cluster_aggs = [
        weight.alias("nb_clients"),
        (F.sum(col("cadence") * col("count")) / weight).alias("centre"),
        F.min("cadence").alias("lowest"),
        F.max("cadence").alias("highest"),
    ]
    clusters = points.groupBy("segment").agg(*cluster_aggs)
    previous_sizes = {}
    for _ in range(max_iterations):
        sorted_clusters = sorted(clusters.collect(), key=lambda cluster: cluster.centre)
        sizes = {cluster.segment: cluster.nb_clients for cluster in sorted_clusters}
        if sizes == previous_sizes:
            break
        previous_sizes = sizes
        clusters = points.groupBy(
            _nearest_cluster(sorted_clusters).alias("segment")
        ).agg(*cluster_aggs)
    return clusters


def _nearest_cluster(clusters: list[Row]) -> Column:
    """Return the name of the cluster with the nearest centroid; ties go to the lower centroid."""
    boundary_cases = [
        when(col("cadence") <= (low.centre + high.centre) / 2, low.segment)
        for low, high in pairwise(clusters)
    ]
    return coalesce(*boundary_cases, lit(clusters[-1].segment))


def _compute_cadences(state: DataFrame) -> DataFrame:
    cadence = (col("somme_jours") / col("nb_intervalles")).cast("double")
    with_gaps = state.filter(col("nb_intervalles") > 0)
    return with_gaps.select(state_segment().alias("segment"), cadence.alias("cadence"))
