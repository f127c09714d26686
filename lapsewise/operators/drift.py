"""Measure drift between baseline and current data with the Population Stability Index (PSI).

The baseline is profiled once into at most ten bins per column. After that, any number of batches,
periods or streams can be compared with it by counting rows per bin.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    log,
    map_from_entries,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from lapsewise.functions.periods import utc_month
from lapsewise.functions.rules import (
    MODERATE_DRIFT,
    RISK_THRESHOLD,
    drift_level,
    drift_verdict,
    is_probability,
)
from lapsewise.operators.quantiles import compute_exact_quantiles, unpivot_features
from lapsewise.runtime.literals import literal_table
from lapsewise.runtime.scratch import materialize

BINS = 10

# Minimum bin share, which keeps the logarithm finite for empty bins.
SHARE_FLOOR = 1e-6

# Round edges and values to the same precision so floating-point error cannot change a value's bin.
EDGE_DECIMALS = 9


@dataclass(frozen=True)
class Binning:
    """Inner bin edges for each column. A bin includes its lower edge."""

    cuts: Mapping[str, Sequence[float]]
    decimals: int | None = EDGE_DECIMALS

    def count(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Count values per key, ``feature`` and ``bin`` in a batch or stream, ignoring null and NaN."""
        values_df = unpivot_features(df, list(self.cuts), keys)
        if self.decimals is not None:
            values_df = values_df.withColumn("value", F.round("value", self.decimals))
        bin_exprs = [
            when(col("feature") == name, _bin_index(cuts))
            for name, cuts in self.cuts.items()
        ]
        return values_df.groupBy(
            *keys, "feature", coalesce(*bin_exprs).alias("bin")
        ).count()


@dataclass(frozen=True)
class Baseline:
    """A baseline distribution: the bin edges and per-bin counts of each column."""

    binning: Binning
    sizes: Mapping[str, Sequence[int]]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Baseline":
        """Build a baseline from exact deciles. Scans ``df`` twice, so materialize it first.

        A column with fewer than three distinct edges gets a single bin, so its PSI is 0.
        """
        deciles = compute_exact_quantiles(df, columns, BINS)
        cuts = {
            name: sorted({round(edge, EDGE_DECIMALS) for edge in edges})[1:-1]
            for name, edges in deciles.items()
        }
        return cls.binned(df, Binning(cuts))

    @classmethod
    def binned(cls, df: DataFrame, binning: Binning) -> "Baseline":
        """Build a baseline using the given bins."""
        bin_counts = {
            name: [0] * (len(cuts) + 1) for name, cuts in binning.cuts.items()
        }
        for name, bin_number, count in binning.count(df).collect():
            bin_counts[name][bin_number - 1] = count
        return cls(binning, bin_counts)

    @classmethod
    def from_document(cls, document: Mapping) -> "Baseline":
        return cls(Binning(**document["binning"]), document["sizes"])

    def to_document(self) -> dict:
        return asdict(self)

    def bins(self, spark: SparkSession) -> DataFrame:
        """Return each bin's bounds, count and share ``p``; ``p`` is null for an empty baseline."""
        rows = []
        for name, counts in self.sizes.items():
            bounds = pairwise([None, *self.binning.cuts[name], None])
            for bin_number, (count, (lower, upper)) in enumerate(
                zip(counts, bounds), start=1
            ):
                share = max(count / sum(counts), SHARE_FLOOR) if any(counts) else None
                rows.append((name, bin_number, lower, upper, count, share))
        schema = (
            "feature string, bin int, lo double, hi double, n_baseline bigint, p double"
        )
        return literal_table(spark, rows, schema)

    def compare_bins(self, counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Join the output of ``binning.count`` to the baseline bins and compute each PSI term."""
        counts_by_bin = map_from_entries(collect_list(struct("bin", "count")))
        current_df = counts.groupBy(*keys, "feature").agg(
            counts_by_bin.alias("sizes"), F.sum("count").alias("n_values")
        )
        p, q = col("p"), col("q")
        return (
            current_df.join(broadcast(self.bins(counts.sparkSession)), "feature")
            .withColumn("n_current", zeroifnull(col("sizes")[col("bin")]))
            .withColumn(
                "q", greatest(col("n_current") / col("n_values"), lit(SHARE_FLOOR))
            )
            .withColumn("psi_term", (q - p) * log(q / p))
            .drop("sizes")
        )

    def index(self, counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute ``n_values``, ``psi`` and ``etat`` per key and feature from ``binning.count``."""
        return (
            self.compare_bins(counts, keys)
            .groupBy(*keys, "feature", "n_values")
            .agg(F.sum("psi_term").alias("psi"))
            .withColumn("etat", drift_level(col("psi")))
        )


def compute_bin_shares(baseline: Baseline, current_df: DataFrame) -> DataFrame:
    """Return the baseline and current share of each bin, for features with more than one bin."""
    return (
        baseline.compare_bins(baseline.binning.count(current_df))
        .filter(coalesce("lo", "hi").isNotNull())
        .select(
            "feature",
            "bin",
            "lo",
            "hi",
            "n_baseline",
            "n_current",
            "p",
            "q",
            "psi_term",
        )
    )


def compute_feature_drift(baseline: Baseline, current_df: DataFrame) -> DataFrame:
    """Return each feature's PSI (null if either dataset is empty) and the overall drift verdict."""
    features = (
        baseline.bins(current_df.sparkSession).filter(col("bin") == 1).select("feature")
    )
    psi_df = baseline.index(baseline.binning.count(current_df))
    max_psi = F.max("psi").over(Window.partitionBy())
    return features.join(broadcast(psi_df), "feature", "left").select(
        "feature", "psi", "etat", *drift_verdict(max_psi)
    )


def compute_monthly_drift(baseline: Baseline, requests: DataFrame) -> DataFrame:
    """Return the drift verdict for each month of valid requests."""
    month_key = ["month_start"]
    requests_with_month = requests.withColumn("month_start", utc_month("received_at"))
    is_drifting = (col("psi") > MODERATE_DRIFT).cast("int")
    return (
        baseline.index(
            baseline.binning.count(requests_with_month, month_key), month_key
        )
        .groupBy(*month_key)
        .agg(
            F.max("n_values").alias("n_requests"),
            F.max("psi").alias("max_psi"),
            F.sum(is_drifting).cast("int").alias("n_drifting"),
        )
        .select("*", *drift_verdict(col("max_psi")))
    )


def compute_monthly_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute the monthly PSI of served probabilities, using the earliest month as the baseline."""
    month_key = ["month_start"]
    valid_df = predictions.filter(is_probability(col("proba")))
    scores = valid_df.withColumn("month_start", utc_month("scored_at"))
    monthly_stats = materialize(
        scores.groupBy(*month_key).agg(
            F.count("*").alias("n_rows"),
            avg((col("proba") >= RISK_THRESHOLD).cast("int")).alias("at_risk_share"),
            unix_micros(F.max("scored_at")).alias("end"),
        )
    )
    # Filter on the stored timestamp rather than the derived month so the scan can skip later files.
    baseline_end = timestamp_micros(
        lit(monthly_stats.agg(F.min("end")).first()[0]).cast("bigint")
    )
    baseline = Baseline.of(valid_df.filter(col("scored_at") <= baseline_end), ["proba"])
    psi_df = baseline.index(baseline.binning.count(scores, month_key), month_key)
    return monthly_stats.drop("end").join(
        psi_df.select(*month_key, "psi", "etat"), month_key
    )


def compute_approx_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each column's nine approximate deciles and the exact PSI over the resulting bins.

    The deciles come from one mergeable sketch, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = [i / BINS for i in range(BINS + 1)]
    quantiles = dict(
        zip(
            columns,
            baseline_df.approxQuantile(list(columns), probabilities, 1 / accuracy),
        )
    )
    cuts = {name: sorted(set(edges))[1:-1] for name, edges in quantiles.items()}
    baseline = Baseline.binned(baseline_df, Binning(cuts, decimals=None))
    deciles = [
        (name, decile, edge)
        for name, edges in quantiles.items()
        for decile, edge in enumerate(edges[1:-1], start=1)
    ]
    deciles_df = literal_table(
        current_df.sparkSession, deciles, "feature string, decile int, edge double"
    )
    psi_df = baseline.index(baseline.binning.count(current_df))
    return psi_df.join(broadcast(deciles_df), "feature").select(
        *deciles_df.columns, "psi"
    )


def count_out_of_range(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's baseline range and the number of current values below and above it.

    PSI cannot detect out-of-range values because its outer bins are unbounded.
    """
    value = col("value")
    ranges = (
        unpivot_features(baseline_df, columns)
        .groupBy("feature")
        .agg(F.min(value).alias("lowest"), F.max(value).alias("highest"))
    )
    return (
        unpivot_features(current_df, columns)
        .join(broadcast(ranges), "feature")
        .groupBy(*ranges.columns)
        .agg(
            F.count("*").alias("n_values"),
            count_if(value < col("lowest")).alias("n_below"),
            count_if(value > col("highest")).alias("n_above"),
        )
    )


def _bin_index(cuts: Sequence[float]) -> Column:
    return expr(" + ".join(["1", *[f"int(value >= {cut!r}D)" for cut in cuts]]))
