"""Tests for model evaluation metrics, using inputs that can be verified by hand."""

import pytest

from lapsewise.operators.evaluation import (
    compute_classification_report,
    compute_confusion_matrix,
    compute_ranking_metrics,
    compute_threshold_curve,
)
from lapsewise.runtime.literals import literal_table
from tests.support import assert_rows_equal

SCHEMA = "proba double, outcome int"


@pytest.fixture
def scored(spark):
    rows = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.5, 0), (0.5, 1)]
    return literal_table(spark, rows, SCHEMA)


def test_auc_counts_tied_pair_as_half(scored):
    assert_rows_equal(compute_ranking_metrics(scored, []), [(3, 3, 6.5 / 9, 1 / 3)])


def test_auc_is_null_for_single_class(scored):
    assert_rows_equal(
        compute_ranking_metrics(scored.filter("outcome = 0"), []), [(0, 3, None, None)]
    )


def test_confusion_matrix_treats_score_at_threshold_as_negative(scored):
    assert_rows_equal(
        compute_confusion_matrix(scored, []),
        [(0, 0, 3), (0, 1, 0), (1, 0, 2), (1, 1, 1)],
    )


def test_classification_report(scored):
    expected = [
        ("fidele", 0.6, 1.0, 0.75, 3),
        ("a risque", 1.0, 1 / 3, 0.5, 3),
        ("accuracy", None, None, 4 / 6, 6),
        ("macro avg", 0.8, 2 / 3, 0.625, 6),
        ("weighted avg", 0.8, 2 / 3, 0.625, 6),
    ]
    assert_rows_equal(compute_classification_report(scored, []), expected)


def test_threshold_curve_flags_score_at_threshold(spark):
    df = literal_table(spark, [(pct / 100, 1) for pct in range(101)], SCHEMA)
    flagged_df = compute_threshold_curve(df, []).select("threshold_pct", "n_flagged")
    assert_rows_equal(flagged_df, [(pct, 101 - pct) for pct in range(101)])
