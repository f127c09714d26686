"""Tests for churn features and labels, using order histories that can be verified by hand."""

from lapsewise.operators.exploration import class_histogram
from lapsewise.operators.features import (
    filter_complete_rows,
    build_current_features,
    build_labelled_features,
)
from lapsewise.operators.star import build_customer_dimension
from lapsewise.runtime.literals import literal_table
from tests.support import (
    DATASET_SCHEMA,
    assert_rows_equal,
    make_orders_df,
    collect_sorted_rows,
)

HISTORIES = {
    1: [None, 10, 20, 30],
    2: [None, 7, 7, 29],
    3: [None, 10, 10],
    4: [None],
    5: [None, 25, 25, None],
    6: [None, 30, 30, 27, 30],
}


def test_dataset_requires_two_prior_gaps_and_labels_churn_at_thirty_days(spark):
    assert collect_sorted_rows(
        build_labelled_features(make_orders_df(spark, HISTORIES))
    ) == [
        (1, 2, 15.0, 5.0, 20.0, 10.0, 1),
        (2, 2, 7.0, 0.0, 7.0, 7.0, 0),
        (5, 2, 25.0, 0.0, 25.0, 25.0, 0),
        (6, 3, 29.0, 1.41, 30.0, 27.0, 1),
    ]


def test_tied_last_orders_are_each_labelled_and_excluded_from_features(spark):
    orders_df = make_orders_df(spark, {1: [None, 10, 20, 30]})
    ties_df = (
        make_orders_df(spark, {1: [0, 0, 0, 1]})
        .union(orders_df)
        .filter("order_number = 4")
    )
    features = (1, 2, 15.0, 5.0, 20.0, 10.0)
    assert_rows_equal(
        build_labelled_features(orders_df.union(ties_df)),
        [(*features, label) for label in (0, 1, 1)],
    )


def test_current_features_match_labelled_features_after_next_order(spark):
    extended_histories = {user_id: [*gaps, 3] for user_id, gaps in HISTORIES.items()}
    expected = collect_sorted_rows(
        build_labelled_features(make_orders_df(spark, extended_histories)).drop("churn")
    )
    assert_rows_equal(
        build_current_features(make_orders_df(spark, HISTORIES)), expected
    )


def test_customer_dimension_counts_all_orders_and_rounds_half_up(spark):
    expected = [
        (1, 4, 20.0),
        (2, 4, 14.3),
        (3, 3, 10.0),
        (4, 1, None),
        (5, 4, 25.0),
        (6, 5, 29.3),
    ]
    assert (
        collect_sorted_rows(build_customer_dimension(make_orders_df(spark, HISTORIES)))
        == expected
    )


def test_incomplete_rows_are_dropped(spark):
    complete_row = (1, 2, 3.0, 0.0, 3.0, 3.0, 0)
    rows_with_nulls = [(2, 2, None, 0.0, 3.0, 3.0, 0), (3, 2, 3.0, 0.0, 3.0, 3.0, None)]
    assert_rows_equal(
        filter_complete_rows(
            literal_table(spark, [complete_row, *rows_with_nulls], DATASET_SCHEMA)
        ),
        [complete_row],
    )


def test_histogram_pads_constant_class_range_and_includes_last_bin_edge(spark):
    rows = [(0, 7.0), (0, 7.0), (1, 0.1), (1, 0.3), (1, 0.5)]
    histogram_df = class_histogram(
        literal_table(spark, rows, "churn int, cadence_moy double"), bins=2
    )
    assert_rows_equal(
        histogram_df,
        [
            (0, 1, 6.5, 7.0, 0, 0.0),
            (0, 2, 7.0, 7.5, 2, 2.0),
            (1, 1, 0.1, 0.3, 1, 1 / 0.6),
            (1, 2, 0.3, 0.5, 2, 2 / 0.6),
        ],
    )
