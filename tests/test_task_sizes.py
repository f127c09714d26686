"""Check that task count scales with the number of order lines, keeping rows per task bounded."""

import pytest

from lapsewise.operators import purchases, skew
from tests.support import assert_rows_equal, stages_run

N_LINES = 40_000
ROWS_PER_TASK = 2000


@pytest.fixture
def lines(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", ROWS_PER_TASK)
    columns = [
        "(id div 2) * 64 AS order_id",
        "id AS product_id",
        "int(id % 2) AS reordered",
    ]
    return spark.range(N_LINES).selectExpr(*columns)


def rows_per_task_of_largest_stage(stages):
    largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    return largest_stage.shuffleReadRecords() / largest_stage.numTasks()


def test_basket_profile_task_size_is_bounded_for_hot_user_id(spark, lines):
    orders = spark.range(N_LINES // 2).selectExpr(
        "id * 64 AS order_id", "1L AS user_id"
    )
    with stages_run(spark) as stages:
        profiles = purchases.build_basket_profiles(lines, orders)
        assert_rows_equal(profiles, [(1, N_LINES // 2, N_LINES, N_LINES, 50.0, 0, 1)])
    assert 0 < rows_per_task_of_largest_stage(stages) <= ROWS_PER_TASK


def test_department_aisle_rollup_task_size_is_bounded(spark, lines):
    facts = lines.withColumns(
        dict.fromkeys(["user_id", "product_id"], lines["product_id"] % 100)
    )
    catalogue_exprs = [
        "id AS product_id",
        "'food' AS departement",
        "string(id % 2) AS rayon",
    ]
    expected = [
        ("aisle", "food", "0", N_LINES // 2, N_LINES // 2, 50, 0.0),
        ("aisle", "food", "1", N_LINES // 2, N_LINES // 2, 50, 100.0),
        ("department", "food", None, N_LINES, N_LINES // 2, 100, 50.0),
        ("total", None, None, N_LINES, N_LINES // 2, 100, 50.0),
    ]
    with stages_run(spark) as stages:
        totals = purchases.rollup_department_aisle_totals(
            facts, spark.range(100).selectExpr(*catalogue_exprs)
        )
        assert_rows_equal(totals, expected)
    assert 0 < rows_per_task_of_largest_stage(stages) <= ROWS_PER_TASK
