"""Tests for the population stability index (PSI) and the drift report."""

import json
import math
from bisect import bisect_right
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lapsewise.operators.drift import (
    Baseline,
    compute_feature_drift,
    compute_approx_drift,
)
from lapsewise.plans.reporting import DRIFT_REPORT, report_drift
from lapsewise.queries.inputs_sql import REQUESTS
from lapsewise.queries.monitoring import drift_psi_approx
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURES
from lapsewise.sources.warehouse import REPORTS
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

ONE_TO_HUNDRED = range(1, 101)


def make_single_column_df(spark, values):
    return literal_table(spark, [(float(value),) for value in values], "x double")


def test_psi_for_known_distribution_shifts(spark):
    batches = {
        (0.0, "stable"): [*ONE_TO_HUNDRED, math.nan],
        (0.0549, "stable"): [x + 5 for x in ONE_TO_HUNDRED],
        (0.1214, "moderee"): [x + 7 for x in ONE_TO_HUNDRED],
        (0.2965, "FORTE"): [x * 1.3 for x in ONE_TO_HUNDRED],
        (12.4339, "FORTE"): [1000] * 10,
    }
    rows = [
        (batch, float(x))
        for batch, values in enumerate(batches.values())
        for x in values
    ]
    baseline = Baseline.of(make_single_column_df(spark, ONE_TO_HUNDRED), ["x"])
    counts = baseline.binning.count(
        literal_table(spark, rows, "batch int, x double"), ["batch"]
    )
    actual = collect_sorted_rows(baseline.index(counts, ["batch"]))
    assert [(round(psi, 4), level) for *_, psi, level in actual] == list(batches)


def test_binning_tolerates_floating_point_error(spark):
    baseline = Baseline.of(make_single_column_df(spark, range(11)), ["x"])
    noisy_df = make_single_column_df(spark, [x - 1e-12 for x in range(11)])
    assert compute_feature_drift(baseline, noisy_df).first().psi == 0


def test_constant_baseline_shows_no_drift(spark):
    drift_df = compute_feature_drift(
        Baseline.of(make_single_column_df(spark, [5] * 10), ["x"]),
        make_single_column_df(spark, [99]),
    )
    assert_rows_equal(drift_df, [("x", 0.0, "stable", "stable", "Aucune action.")])


@pytest.mark.parametrize(
    "baseline, current", [([], ONE_TO_HUNDRED), (ONE_TO_HUNDRED, [])]
)
def test_drift_is_undefined_when_either_input_is_empty(spark, baseline, current):
    baseline = make_single_column_df(spark, baseline)
    current = make_single_column_df(spark, current)
    assert_rows_equal(
        compute_feature_drift(Baseline.of(baseline, ["x"]), current),
        [("x", *[None] * 4)],
    )
    assert collect_sorted_rows(compute_approx_drift(baseline, current, ["x"])) == []


def test_report_is_overwritten_and_shows_highest_drift_level(dataset, warehouse):
    report_drift(dataset, dataset, warehouse)
    report_drift(
        dataset, dataset.withColumn("cadence_moy", col("cadence_moy") * 2), warehouse
    )
    report = json.loads(Path(warehouse.path(REPORTS, DRIFT_REPORT)).read_text())
    assert list(report) == [
        "date",
        "seuils",
        "variables",
        "derive_globale",
        "recommandation",
    ]
    assert tuple(report["variables"]) == FEATURES
    assert report["variables"]["cadence_std"] == {"psi": 0.0, "etat": "stable"}
    assert (
        report["derive_globale"]
        == report["variables"]["cadence_moy"]["etat"]
        == "FORTE"
    )


def test_approx_deciles_are_within_tolerance_and_psi_matches_bins(
    spark, shop, dataset_rows
):
    requests = fetch_sql_rows(
        shop, f"SELECT request_id, {', '.join(FEATURES)} FROM ({REQUESTS})"
    )
    actual = collect_sorted_rows(drift_psi_approx(spark, shop))
    n_rows = len(dataset_rows)
    rank_tolerance = 0.001 * n_rows + 1
    assert len(actual) == 45
    for position, name in enumerate(FEATURES, start=1):
        baseline, current = (
            [row[position] for row in data] for data in (dataset_rows, requests)
        )
        rows = [row for row in actual if row[0] == name]
        bin_edges = sorted({row[2] for row in rows} - {min(baseline), max(baseline)})
        baseline_counts, current_counts = (
            Counter(bisect_right(bin_edges, x) for x in xs)
            for xs in (baseline, current)
        )
        proportions = [
            (baseline_counts[b] / n_rows, max(current_counts[b] / len(current), 1e-6))
            for b in baseline_counts
        ]
        for _, decile, edge, psi in rows:
            assert edge in baseline
            assert (
                sum(x < edge for x in baseline) <= decile * n_rows / 10 + rank_tolerance
            )
            assert (
                sum(x <= edge for x in baseline)
                >= decile * n_rows / 10 - rank_tolerance
            )
            assert psi == pytest.approx(
                sum((q - p) * math.log(q / p) for p, q in proportions)
            )
