"""Tests for aisle and department rollups, using synthetic catalogue and purchase data."""

import pytest

from lapsewise.operators.purchases import rollup_department_aisle_totals
from lapsewise.runtime.literals import literal_table
from tests.support import assert_rows_equal, stages_run

FACTS_SCHEMA = "order_id bigint, user_id bigint, product_id bigint, reordered int"
CATALOGUE_SCHEMA = "product_id bigint, departement string, rayon string"


@pytest.mark.usefixtures("many_partitions")
def test_aisle_names_are_not_shuffled_with_fact_rows(spark):
    facts = spark.range(50_000).selectExpr(
        "id div 5 AS order_id",
        "id div 50 AS user_id",
        "id % 199 AS product_id",
        "1 AS reordered",
    )

    def measure_shuffle_bytes(aisle_expr):
        columns = [
            "id AS product_id",
            "string(id % 3) AS departement",
            f"{aisle_expr} AS rayon",
        ]
        with stages_run(spark) as stages:
            totals = rollup_department_aisle_totals(
                facts, spark.range(199).selectExpr(*columns)
            )
            assert len(totals.collect()) == 199 + 3 + 1
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert (
        0
        < measure_shuffle_bytes("sha2(string(id), 512)")
        < 1.2 * measure_shuffle_bytes("string(id)")
    )


def test_rollup_handles_nulls_duplicates_and_empty_inputs(spark):
    products = [
        (1, None, None),
        (2, None, "tea"),
        (3, "", "tea"),
        (3, "", "tea"),
        (3, "", "Tea "),
    ]
    catalogue = literal_table(
        spark, [*products, (4, "", None), (None, "food", "tea")], CATALOGUE_SCHEMA
    )
    min_id, max_id = -(2**63), 2**63 - 1
    matched_rows = [
        (min_id, None, 1, None),
        (max_id, min_id, 2, 1),
        (max_id, max_id, 2, 0),
        (max_id, min_id, 3, 1),
    ]
    facts = literal_table(
        spark, [*matched_rows, (5, 5, None, 1), (5, 5, 99, 1)], FACTS_SCHEMA
    )
    expected = [
        ("aisle", None, None, 1, 1, 0, None),
        ("aisle", None, "tea", 2, 1, 2, 50.0),
        ("aisle", "", "tea", 2, 1, 1, 100.0),
        ("aisle", "", "Tea ", 1, 1, 1, 100.0),
        ("department", None, None, 3, 2, 2, 50.0),
        ("department", "", None, 3, 1, 1, 100.0),
        ("total", None, None, 6, 2, 2, 80.0),
    ]
    assert_rows_equal(rollup_department_aisle_totals(facts, catalogue), expected)
    assert_rows_equal(rollup_department_aisle_totals(facts.limit(0), catalogue), [])
    assert_rows_equal(rollup_department_aisle_totals(facts, catalogue.limit(0)), [])
