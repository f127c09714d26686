"""Distributed exact quantiles for columns of any size.

Spark's ``percentile`` collects every distinct value of a column in one task. This module ranks the
distinct values in parallel and fetches only the two adjacent to each target rank.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnan, lit, sequence

from lapsewise.operators.skew import with_running_aggregates


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into ``feature`` and ``value``, dropping null and NaN values."""
    doubles = df.selectExpr(
        *keys, *[f"double(`{name}`) AS `{name}`" for name in columns]
    )
    unpivoted = doubles.unpivot(list(keys), list(columns), "feature", "value")
    return unpivoted.filter(col("value").isNotNull() & ~isnan("value"))


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], steps: int
) -> dict[str, list[float]]:
    """Return each column's interpolated quantiles at 0, 1 / steps, ..., 1; empty if no values."""
    counts = (
        unpivot_features(df, columns)
        .groupBy("feature", "value")
        .agg(count("*").alias("n"))
    )
    first_rank = col("n_before")
    value = col("value")
    lower_rank = expr(f"step * (n_total - 1) div {steps}")
    fraction = expr(f"step * (n_total - 1) % {steps}") / steps
    interpolated = (
        with_running_aggregates(counts, ["feature"], ["value"], ["n"], totals=True)
        .withColumn("step", explode(sequence(lit(0), lit(steps))))
        .filter(lower_rank.between(first_rank - 1, first_rank + col("n") - 1))
        .groupBy("feature", "step")
        .agg(F.min(value) + F.max(fraction) * (F.max(value) - F.min(value)))
    )
    quantiles = {name: [] for name in columns}
    for name, _, quantile in sorted(interpolated.collect()):
        quantiles[name].append(quantile)
    return quantiles
