"""Tests for approximate and iterative algorithms against brute-force references."""

from collections import defaultdict
from statistics import fmean

import pytest

from lapsewise.operators.evaluation import compute_approx_auc
from lapsewise.operators.segments import estimate_cadence_percentiles, refit_segments
from lapsewise.queries import cadence, inputs_sql, predictions, sales
from lapsewise.runtime.literals import literal_table
from tests.support import (
    assert_rows_equal,
    exact,
    pairwise_auc,
    collect_sorted_rows,
    fetch_sql_rows,
)

CADENCES_SQL = (
    "SELECT somme_jours / nb_intervalles FROM cadence_state WHERE nb_intervalles > 0"
)


def make_cadence_state_df(spark, cadences):
    rows = [(exact(value), 1) for value in cadences]
    return literal_table(
        spark, rows, "somme_jours decimal(28,6), nb_intervalles bigint"
    )


def k_means(values, n_iterations=100):
    def group_by_label(labels):
        groups = defaultdict(list)
        for label, value in zip(labels, values):
            groups[label].append(value)
        return groups

    labels = [
        "frequent" if v <= 10 else "regulier" if v <= 25 else "a risque" for v in values
    ]
    for _ in range(n_iterations):
        centroids = {
            label: fmean(group) for label, group in group_by_label(labels).items()
        }
        labels = [
            min((abs(v - c), c, label) for label, c in centroids.items())[2]
            for v in values
        ]
    return [
        (label, len(g), fmean(g), min(g), max(g))
        for label, g in group_by_label(labels).items()
    ]


@pytest.mark.parametrize("folder", ["shop", "sample_dir"])
def test_approx_buyer_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_sql = f"""
        SELECT product_id, count(*), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (reordered = 1)
        FROM ({inputs_sql.FACTS}) WHERE product_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    actual = collect_sorted_rows(sales.product_buyers_approx(spark, data_dir))
    for row, expected in zip(actual, fetch_sql_rows(data_dir, counts_sql), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)


def test_cadence_percentiles_are_within_rank_tolerance(spark, shop):
    values = [value for (value,) in fetch_sql_rows(shop, CADENCES_SQL)]
    actual = collect_sorted_rows(cadence.cadence_quantiles_approx(spark, shop))
    rank_tolerance = 0.001 * len(values) + 1
    assert [(row[0], row[2]) for row in actual] == [
        (pct, len(values)) for pct in range(1, 100)
    ]
    for pct, estimate, size in actual:
        assert (
            sum(value < estimate - 1e-9 for value in values)
            <= pct * size / 100 + rank_tolerance
        )
        assert (
            sum(value <= estimate + 1e-9 for value in values)
            >= pct * size / 100 - rank_tolerance
        )


def test_approx_weekly_auc_is_within_tolerance(spark, shop):
    week_expr = inputs_sql.utc_period("week", "scored_at")
    groups = defaultdict(list)
    for version, week_start, *prediction in fetch_sql_rows(
        shop,
        f"SELECT model_version, {week_expr}, proba, outcome FROM ({inputs_sql.OUTCOMES})",
    ):
        groups[version, week_start].append(prediction)
    actual = collect_sorted_rows(predictions.roc_auc_approx(spark, shop))
    assert [row[:2] for row in actual] == sorted(groups)
    for version, week_start, n_pos, n_neg, auc in actual:
        labels = [label for _, label in groups[version, week_start]]
        assert (n_pos, n_neg) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(
            pairwise_auc(groups[version, week_start]), abs=0.005
        )


def test_approx_auc_handles_nearly_equal_scores(spark):
    scored = [
        (0.5 + (i * 37 % 1000 + 300 * (i % 2)) * 1e-12, i % 2) for i in range(3000)
    ]
    rows = [("v1", *row) for row in scored]
    df = literal_table(spark, rows, "v string, proba double, outcome int")
    assert compute_approx_auc(df, ["v"]).first().auc == pytest.approx(
        pairwise_auc(scored), abs=0.005
    )


def test_cadence_clusters_match_reference_k_means(spark, shop):
    values = [value for (value,) in fetch_sql_rows(shop, CADENCES_SQL)]
    assert_rows_equal(cadence.cadence_clusters(spark, shop), k_means(values))


@pytest.mark.parametrize(
    "values, passes",
    [
        ([9, 10.5, 24.5, 26], 100),
        ([8, 12, 20], 100),
        ([3], 100),
        ([1, 9, 11, 12, 30, 90], 1),
    ],
    ids=["a segment empties", "tie", "one customer", "stopped early"],
)
def test_clustering_edge_cases(spark, values, passes):
    assert_rows_equal(
        refit_segments(make_cadence_state_df(spark, values), passes),
        k_means(values, passes),
    )


def test_empty_state_returns_no_estimates(spark):
    assert collect_sorted_rows(refit_segments(make_cadence_state_df(spark, []))) == []
    assert (
        collect_sorted_rows(
            estimate_cadence_percentiles(make_cadence_state_df(spark, []))
        )
        == []
    )
