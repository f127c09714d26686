"""Check that the code paths for large baskets and long order histories match the regular ones."""

import pytest

from lapsewise.operators import subscriptions
from lapsewise.operators.subscriptions import (
    find_co_purchased_products,
    compute_repurchase_cadences,
)
from lapsewise.queries import sales_sql
from lapsewise.queries.inputs import QueryInputs
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import GAP, GAP_TYPE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    exact,
    make_orders_df,
    stages_run,
)

ORDER_LINES_SCHEMA = "order_id bigint, product_id bigint"
ORDERS_SCHEMA = f"order_id bigint, user_id bigint, order_number int, {GAP} {GAP_TYPE}"


@pytest.mark.parametrize(
    "folder, large_basket", [("shop", 0), ("shop", 2), ("sample_dir", 100)]
)
def test_co_purchases_are_independent_of_large_basket_threshold(
    spark, request, folder, large_basket
):
    data_dir = request.getfixturevalue(folder)
    actual = find_co_purchased_products(
        QueryInputs(spark, data_dir).lines(), large_basket=large_basket
    )
    assert_matches_sql(actual, data_dir, sales_sql.PRODUCTS_BOUGHT_TOGETHER)


def test_full_catalogue_basket_is_not_exploded_into_pairs(spark):
    full_catalogue_basket = spark.range(100_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    lines = full_catalogue_basket.union(
        literal_table(spark, [(1, 5), (1, 99_999)], ORDER_LINES_SCHEMA)
    )
    actual = (
        find_co_purchased_products(lines, limit=2)
        .filter("product_id IN (0, 5)")
        .drop("confidence", "lift")
    )
    assert_rows_equal(
        actual, [(0, 1, 1, 1), (0, 2, 2, 1), (5, 1, 99_999, 2), (5, 2, 0, 1)]
    )


def test_product_pairs_are_not_shuffled_individually(spark):
    lines = spark.range(10_000).selectExpr("id div 200 AS order_id", "id AS product_id")
    with stages_run(spark) as stages:
        assert len(find_co_purchased_products(lines, limit=1).collect()) == 10_000
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 10 * 10_000


@pytest.mark.parametrize("large_basket", [60, 1000])
def test_co_purchases_are_independent_of_bucket_size(
    spark, sample_dir, monkeypatch, large_basket
):
    monkeypatch.setattr(subscriptions, "_PAIRS_PER_BUCKET", 10_000)
    actual = find_co_purchased_products(
        QueryInputs(spark, sample_dir).lines(), large_basket=large_basket
    )
    assert_matches_sql(actual, sample_dir, sales_sql.PRODUCTS_BOUGHT_TOGETHER)


def test_co_purchases_support_full_int64_id_range(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    lines = literal_table(
        spark,
        [(1, min_id), (1, 0), (1, max_id), (2, 0), (2, max_id), (3, 0)],
        ORDER_LINES_SCHEMA,
    )
    actual = find_co_purchased_products(lines, limit=1).drop("confidence", "lift")
    assert_rows_equal(actual, [(min_id, 1, 0, 1), (0, 1, max_id, 2), (max_id, 1, 0, 2)])
    assert_rows_equal(find_co_purchased_products(lines.filter("order_id = 3")), [])
    assert_rows_equal(find_co_purchased_products(lines.filter("order_id = 4")), [])


def test_intervals_span_block_boundaries_in_long_history(spark):
    orders = make_orders_df(spark, {0: [0.5] * 9000 + [None] + [1] * 999})
    lines = literal_table(
        spark,
        [(order_id, 7) for order_id in (1, 3, 8999, 9500, 9510)],
        ORDER_LINES_SCHEMA,
    )
    assert_rows_equal(
        compute_repurchase_cadences(lines, orders),
        [(7, 4, 1, 3, (1 + 4498 + 10) / 3, 10)],
    )


def test_intervals_are_independent_of_block_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(subscriptions, "_ORDERS_PER_BLOCK_BITS", 4)
    inputs = QueryInputs(spark, sample_dir)
    actual = compute_repurchase_cadences(inputs.lines(), inputs.orders())
    assert_matches_sql(actual, sample_dir, sales_sql.PRODUCT_REPURCHASE_CADENCE)


@pytest.mark.usefixtures("many_partitions")
def test_lines_of_short_histories_are_shuffled_only_twice(spark):
    orders = make_orders_df(spark, {user_id: [7] * 99 for user_id in range(3)})
    lines = spark.range(30_000).selectExpr(
        "id div 100 AS order_id", "id % 100 AS product_id"
    )
    with stages_run(spark) as stages:
        actual = compute_repurchase_cadences(lines, orders)
        assert_rows_equal(
            actual, [(product_id, 294, 3, 294, 7, 7) for product_id in range(100)]
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * 30_000


def test_orders_and_lines_are_each_read_from_only_two_shuffles(spark):
    columns = [
        "id AS order_id",
        "id div 50 AS user_id",
        "int(id % 50 + 1) AS order_number",
    ]
    orders = spark.range(20_000).selectExpr(*columns, f"7.0 AS {GAP}")
    lines = (
        spark.range(20_000)
        .selectExpr("id AS order_id", "7L AS product_id")
        .hint("merge")
    )
    with stages_run(spark) as stages:
        assert_rows_equal(
            compute_repurchase_cadences(lines, orders), [(7, 19_600, 400, 19_600, 7, 7)]
        )
    assert 0 < sum(stage.shuffleReadRecords() for stage in stages) < 4.1 * 20_000


@pytest.mark.parametrize(
    "block_bits, stretch_bits, intervals", [(9, 9, 99), (0, 0, 0), (2, 2, 2)]
)
def test_intervals_of_edge_case_orders_are_independent_of_partitioning(
    spark, monkeypatch, block_bits, stretch_bits, intervals
):
    monkeypatch.setattr(subscriptions, "_ORDERS_PER_BLOCK_BITS", block_bits)
    monkeypatch.setattr(subscriptions, "_ORDERS_PER_STRETCH_BITS", stretch_bits)
    monkeypatch.setattr(subscriptions, "_INTERVALS_PER_WINDOW", intervals)
    # Synthetic data: duplicate rows, reused order IDs and numbers, nulls, a skipped order
    # number and an out-of-range gap.
    rows = [(1, 1, 1, None), (2, 1, 2, 3), (3, 1, 3, 2), (3, 1, 3, 2), (4, 1, 3, 4.5)]
    rows += [(5, 1, 3, 400), (None, 1, 4, 1), (6, 1, 5, 0), (7, 1, 7, 9)]
    rows += [
        (1, 2, 1, None),
        (8, 2, 2, 10),
        (9, None, 2, 1),
        (9, 2, None, 1),
        (9, 2, 0, 1),
    ]
    orders = literal_table(
        spark, [(*row[:3], exact(row[3])) for row in rows], ORDERS_SCHEMA
    )
    orders_by_product = {
        7: [1, 2, 2, 3, 4, 5, 6, 7, 8, 9],
        8: [3, 4, 5],
        9: [5, 7, None, 99],
        None: [1, 2],
    }
    lines = literal_table(
        spark,
        [(id_, p) for p, ids in orders_by_product.items() for id_ in ids],
        ORDER_LINES_SCHEMA,
    )
    expected = [(7, 5, 2, 4, (3 + 4.5 + 1 + 10) / 4, 3.75), (9, 1, 1, 0, None, None)]
    assert_rows_equal(compute_repurchase_cadences(lines, orders), expected)


def test_empty_orders_or_lines_produce_no_intervals(spark):
    orders = make_orders_df(spark, {0: [None, 1]})
    lines = literal_table(spark, [(1, 7)], ORDER_LINES_SCHEMA)
    assert_rows_equal(compute_repurchase_cadences(lines.limit(0), orders), [])
    assert_rows_equal(compute_repurchase_cadences(lines, orders.limit(0)), [])
