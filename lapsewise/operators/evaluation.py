"""Evaluation metrics for predicted churn probabilities.

Each function takes rows with ``proba`` and ``outcome`` and computes its metrics grouped by
``keys``, such as a model version or a fold. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapsewise.functions.rules import RISK_THRESHOLD, is_probability
from lapsewise.operators.skew import with_rank, with_running_aggregates

# Display names of outcomes 0 and 1 in reports.
CLASS_NAMES = ("fidele", "a risque")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and a known outcome."""
    return predictions.filter(is_probability(col("proba")) & col("outcome").isin(0, 1))


def compute_ranking_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class counts, exact ROC AUC and at-risk recall (null if a required class is empty).

    Each positive is credited with all lower-scored negatives and half of the tied ones, so a
    cumulative count over the distinct scores replaces pairwise comparison.
    """
    positives = col("n_pos")
    negatives = col("n_neg")
    score_counts = predictions.groupBy(*keys, "proba").agg(*_class_sizes())
    u_statistic = F.sum(positives * (col("n_neg_before") + negatives / 2))
    true_positives = F.sum(when(_predicts_churn(), positives).otherwise(0))
    return (
        with_running_aggregates(score_counts, keys, ["proba"], ["n_neg"])
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("n_pos"),
            F.sum(negatives).alias("n_neg"),
            try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            try_divide(true_positives, F.sum(positives)).alias("rappel_a_risque"),
        )
    )


def compute_approx_auc(
    predictions: DataFrame, keys: Sequence[str], n_quantiles: int = 400
) -> DataFrame:
    """Compute class counts and ROC AUC to within ``1.25 / n_quantiles``, without a full sort.

    Each class is summarised by evenly spaced quantiles, and the AUC is computed from those. Unlike
    with fixed score bins, the error bound holds for any score distribution.
    """
    percentiles = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    class_sketches = predictions.groupBy(*keys, "outcome").agg(
        F.count("*").alias("size"),
        percentile_approx("proba", percentiles, 8 * n_quantiles).alias("sketch"),
    )
    outcome = col("outcome")
    score_window = Window.partitionBy(*keys).orderBy("proba")
    cumulative_negatives = F.sum(1 - outcome).over(score_window)
    tied_negatives = F.sum(1 - outcome).over(score_window.rangeBetween(0, 0))
    class_counts = {
        "n_pos": F.max(col("size") * outcome),
        "n_neg": F.max(col("size") * (1 - outcome)),
    }
    has_both_classes = least(*class_counts.values()) > 0
    return (
        class_sketches.select(
            *keys, "outcome", "size", explode("sketch").alias("proba")
        )
        .withColumn("wins", outcome * (cumulative_negatives - tied_negatives / 2))
        .groupBy(*keys)
        .agg(
            *[count.alias(name) for name, count in class_counts.items()],
            when(has_both_classes, F.sum("wins") / n_quantiles**2).alias("auc"),
        )
    )


def compute_confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per actual and predicted class, including empty cells."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("n_rows"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return _count_confusion_cells(predictions, keys).select(
        *keys, inline(array(*cells))
    )


def compute_classification_report(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages; 0 on zero division."""
    support = [
        _confusion_cell(label, 0) + _confusion_cell(label, 1) for label in (0, 1)
    ]
    n_rows = support[0] + support[1]

    def compute_class_metrics(label: int) -> list[Column]:
        n_correct = _confusion_cell(label, label)
        n_predicted = _confusion_cell(0, label) + _confusion_cell(1, label)
        denominators = (n_predicted, support[label], (n_predicted + support[label]) / 2)
        return [
            zeroifnull(try_divide(n_correct, denominator))
            for denominator in denominators
        ]

    def build_row(label: str, metrics: Sequence[Column], row_support: Column) -> Column:
        metric_cols = [
            metric.alias(name)
            for metric, name in zip(metrics, ("precision", "recall", "f1"))
        ]
        return struct(
            lit(label).alias("label"), *metric_cols, row_support.alias("support")
        )

    loyal_metrics = compute_class_metrics(0)
    at_risk_metrics = compute_class_metrics(1)
    null_metric = lit(None).cast("double")
    weighted_avg = [
        (a * support[0] + b * support[1]) / n_rows
        for a, b in zip(loyal_metrics, at_risk_metrics)
    ]
    report_rows = array(
        build_row(CLASS_NAMES[0], loyal_metrics, support[0]),
        build_row(CLASS_NAMES[1], at_risk_metrics, support[1]),
        build_row(
            "accuracy",
            [
                null_metric,
                null_metric,
                (_confusion_cell(0, 0) + _confusion_cell(1, 1)) / n_rows,
            ],
            n_rows,
        ),
        build_row(
            "macro avg",
            [(a + b) / 2 for a, b in zip(loyal_metrics, at_risk_metrics)],
            n_rows,
        ),
        build_row("weighted avg", weighted_avg, n_rows),
    )
    return (
        _count_confusion_cells(predictions, keys)
        .filter(n_rows > 0)
        .select(*keys, inline(report_rows))
    )


def compute_threshold_curve(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and false positive rate at each whole-percent threshold.

    Each row is counted once, in the bucket of the highest threshold it reaches. The 101 buckets are
    then summed cumulatively in descending order.
    """
    nearest_pct = rint(col("proba") * 100).cast("int")
    bucket = nearest_pct - (col("proba") < nearest_pct / 100).cast("int")
    bucket_counts = predictions.groupBy(*keys, bucket.alias("step")).agg(
        *_class_sizes()
    )
    bucket_map = map_from_entries(
        collect_list(struct("step", struct("n_pos", "n_neg")))
    )
    current_bucket = col("steps")[col("threshold_pct")]
    cumulative_window = Window.partitionBy(*keys).orderBy(desc("threshold_pct"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives, negatives = (
        F.sum(zeroifnull(current_bucket[name])) for name in ("n_pos", "n_neg")
    )
    true_positives = positives.over(cumulative_window)
    false_positives = negatives.over(cumulative_window)
    return (
        bucket_counts.groupBy(*keys)
        .agg(bucket_map.alias("steps"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .select(
            *keys,
            "threshold_pct",
            (true_positives + false_positives).alias("n_flagged"),
            true_positives.alias("n_caught"),
            try_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            try_divide(true_positives, positives.over(total_window)).alias("recall"),
            try_divide(false_positives, negatives.over(total_window)).alias(
                "false_alarm_rate"
            ),
        )
    )


def compute_decile_lift(
    predictions: DataFrame, keys: Sequence[str], tiebreaker_col: str
) -> DataFrame:
    """Compute predicted churn, observed churn and lift per score decile, highest risk first."""
    ranked_df = with_rank(
        predictions.select(*keys, "proba", "outcome", tiebreaker_col),
        keys,
        [desc("proba"), tiebreaker_col],
    )
    decile = expr("int(1 + 10 * (rank - 1) div group_size)")
    cumulative_window = Window.partitionBy(*keys).orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    churn_rate = col("n_churn") / col("n_rows")
    total_churners = F.sum("n_churn").over(total_window)
    return (
        ranked_df.groupBy(*keys, decile.alias("decile"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("outcome").alias("n_churn"),
            avg("proba").alias("mean_proba"),
        )
        .withColumns(
            {
                "churn_rate": churn_rate,
                "lift": try_divide(
                    churn_rate, total_churners / F.sum("n_rows").over(total_window)
                ),
                "cumulative_recall": try_divide(
                    F.sum("n_churn").over(cumulative_window), total_churners
                ),
            }
        )
    )


def compute_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure probability calibration, which ranking metrics do not capture.

    ``bias`` is the mean probability minus the churn rate. ``brier_skill`` is the relative reduction
    in squared error compared with always predicting the churn rate.
    """
    churn_rate = avg("outcome")
    mean_proba = avg("proba")
    brier = avg((col("proba") - col("outcome")) ** 2)
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        mean_proba.alias("mean_proba"),
        churn_rate.alias("churn_rate"),
        (mean_proba - churn_rate).alias("bias"),
        brier.alias("brier"),
        (1 - try_divide(brier, churn_rate * (1 - churn_rate))).alias("brier_skill"),
    )


def _predicts_churn() -> Column:
    """Check whether churn is the more likely class. Unlike the retention action, this excludes ties."""
    return col("proba") > RISK_THRESHOLD


def _class_sizes() -> list[Column]:
    outcome = col("outcome")
    return [
        count_if(outcome == 1).alias("n_pos"),
        count_if(outcome == 0).alias("n_neg"),
    ]


def _count_confusion_cells(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    cell_index = col("outcome") * 2 + _predicts_churn().cast("int")
    return predictions.groupBy(*keys).agg(
        *[count_if(cell_index == i).alias(f"cell_{i}") for i in range(4)]
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual * 2 + predicted}")
