"""Exploratory analysis of loyal versus churned customers, before model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from lapsewise.functions.arithmetic import correlation
from lapsewise.functions.rules import cadence_segment, lapse_label
from lapsewise.operators.features import filter_numbered_orders
from lapsewise.operators.skew import with_running_aggregates
from lapsewise.runtime.scratch import materialize
from lapsewise.schemas import FEATURES, GAP, LABEL

CORRELATION_PREFIX = "corr_"

# A block holds at most 2 ** 12 distinct order numbers, and 32 bits allow 2 ** 20 blocks.
_ORDER_BLOCK_BITS = 12


def dataset_statistics(dataset: DataFrame) -> DataFrame:
    """Return row count, class balance and feature correlations with churn, one row per statistic."""
    label = col(LABEL)
    stats = {
        "n_rows": count("*"),
        "n_churn_0": count_if(label == 0),
        "n_churn_1": count_if(label == 1),
        "churn_rate": avg(label),
        **{
            CORRELATION_PREFIX + name: correlation(col(name), label)
            for name in FEATURES
        },
    }
    wide_df = dataset.agg(
        *[stat.cast("double").alias(name) for name, stat in stats.items()]
    )
    return wide_df.unpivot([], list(stats), "statistic", "amount")


def class_histogram(
    dataset: DataFrame, feature: str = "cadence_moy", bins: int = 40
) -> DataFrame:
    """Compute a density histogram of a two-decimal feature over each label's own range.

    Values are binned as integer hundredths to avoid floating-point error at bin edges. Empty bins
    are included, and a zero-width range is padded by 0.5 on each side.
    """
    hundredths = F.round(col(feature) * 100).cast("bigint")
    value_counts = materialize(
        dataset.groupBy(LABEL, hundredths.alias("value")).count()
    )
    padding = when(F.min("value") == F.max("value"), 50).otherwise(0)
    ranges = value_counts.groupBy(LABEL).agg(
        (F.min("value") - padding).alias("start"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
        F.sum("count").alias("class_size"),
    )
    bin_index = expr(f"(value - start) * {bins} div span").cast("int")
    bin_counts = (
        value_counts.join(broadcast(ranges), LABEL)
        .groupBy(LABEL, least(bin_index + 1, lit(bins)).alias("bin"))
        .agg(F.sum("count").alias("count"))
    )

    def get_bin_edge(index: Column) -> Column:
        return (col("start") * bins + col("span") * index) / (100 * bins)

    n_rows = zeroifnull("count")
    bin_width = col("span") / (100 * bins)
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    return all_bins.join(broadcast(bin_counts), [LABEL, "bin"], "left").select(
        LABEL,
        "bin",
        get_bin_edge(col("bin") - 1).alias("lo"),
        get_bin_edge(col("bin")).alias("hi"),
        n_rows.alias("n_rows"),
        (n_rows / col("class_size") / bin_width).alias("density"),
    )


def churn_per_segment(dataset: DataFrame) -> DataFrame:
    """Compute the churn rate per cadence segment, the heuristic baseline a model has to beat."""
    segment = cadence_segment(col("cadence_moy"), lit(1))
    total_churners = F.sum("n_churn").over(Window.partitionBy())
    return (
        dataset.groupBy(segment.alias("segment"))
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("n_churn"))
        .withColumn("churn_rate", col("n_churn") / col("n_rows"))
        .withColumn("churner_share", try_divide("n_churn", total_churners))
    )


def churn_per_first_aisle(
    dataset: DataFrame, facts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the churn rate per aisle in customers' first orders, and its lift over the overall rate."""
    customers = materialize(
        dataset.groupBy("user_id").agg(
            count("*").alias("n_rows"), F.sum(LABEL).alias("n_churn")
        )
    )
    churn_rate = F.sum("n_churn") / F.sum("n_rows")
    first_order_aisles = (
        facts.filter(col("order_number") == 1)
        .select("user_id", "product_id")
        .distinct()
        .join(catalogue, "product_id")
        .select("user_id", "rayon")
        .distinct()
    )
    return (
        first_order_aisles.join(customers, "user_id")
        .groupBy("rayon")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_churn").alias("n_churn"),
            churn_rate.alias("churn_rate"),
        )
        .withColumn(
            "lift", try_divide("churn_rate", customers.agg(churn_rate).scalar())
        )
    )


def segment_backtest(orders: DataFrame) -> DataFrame:
    """Compute the next-order lapse rate per cadence segment, segmenting on prior gaps only."""
    gap = col(GAP)
    order_stats = (
        filter_numbered_orders(orders)
        .filter(gap.isNotNull())
        .groupBy("user_id", "order_number")
        .agg(
            count("*").alias("gaps"),
            F.sum(gap).alias("days"),
            F.sum(lapse_label(gap)).alias("lapses"),
        )
    )
    block = shiftright("order_number", _ORDER_BLOCK_BITS)
    return (
        with_running_aggregates(
            order_stats, ["user_id"], ["order_number"], ["gaps", "days"], block=block
        )
        .filter(col("gaps_before") > 0)
        .groupBy(
            cadence_segment(col("days_before"), col("gaps_before")).alias("segment")
        )
        .agg(
            F.sum("gaps").alias("n_orders"),
            count_distinct("user_id").alias("nb_clients"),
            F.sum("lapses").alias("n_lapses"),
        )
        .withColumn("lapse_rate", col("n_lapses") / col("n_orders"))
    )


def retention_curve(orders: DataFrame) -> DataFrame:
    """Compute customer retention and drop-off at each order number that is some customer's last."""
    drop_offs = (
        filter_numbered_orders(orders)
        .filter(col("order_number") >= 1)
        .groupBy("user_id")
        .agg(F.max("order_number").alias("order_number"))
        .groupBy("order_number")
        .agg(count("*").alias("n_stopped"))
    )
    block = shiftright("order_number", _ORDER_BLOCK_BITS)
    n_reached = col("n_stopped_total") - col("n_stopped_before")
    cumulative_df = with_running_aggregates(
        drop_offs, [], ["order_number"], ["n_stopped"], block=block, totals=True
    )
    return cumulative_df.select(
        "order_number",
        n_reached.alias("n_reached"),
        "n_stopped",
        (n_reached / col("n_stopped_total")).alias("reached_share"),
        (col("n_stopped") / n_reached).alias("stop_rate"),
    )
