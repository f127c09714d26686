"""Tests for incremental fact table loads from CSV deliveries. All records are synthetic."""

from unittest.mock import patch

import pytest

from lapsewise.operators.star import FACT_TABLE
from lapsewise.plans import building
from lapsewise.plans.building import add_deliveries, load_deliveries
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import ORDERS, PRIOR_LINES
from lapsewise.sources.tables import INPUT_SCHEMAS
from lapsewise.sources.warehouse import MART, Warehouse
from tests.support import assert_rows_equal

ALL_FACT_KEYS = [(1, 7), (1, 9), (2, 8), (2, 9)]


def make_incoming_csv_df(spark, delivery_id, order_id, order_lines):
    records = [(ORDERS, f"{order_id},5,prior,{order_id},0,9,3")]
    records += [
        (PRIOR_LINES, f"{order},{product},1,0") for order, product in order_lines
    ]
    rows = [
        (n, delivery_id, table.file_name, n, text)
        for n, (table, text) in enumerate(records, start=2)
    ]
    return literal_table(spark, rows, INPUT_SCHEMAS["incoming_csv"])


def read_fact_keys(warehouse):
    return warehouse.read(MART, FACT_TABLE).select("order_id", "product_id")


@pytest.fixture
def stocked(spark, tmp_path):
    """Build a warehouse with one fact row and one order line whose order has not arrived yet."""
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    first_delivery_df = make_incoming_csv_df(spark, 1, 1, [(1, 7), (2, 8)])
    load_deliveries(first_delivery_df, warehouse)
    add_deliveries(first_delivery_df, warehouse)
    return warehouse


def test_incremental_load_does_not_rewrite_existing_fact_files(spark, stocked):
    files_before = set(read_fact_keys(stocked).inputFiles())
    add_deliveries(make_incoming_csv_df(spark, 2, 2, [(1, 9), (2, 9)]), stocked)
    assert_rows_equal(read_fact_keys(stocked), ALL_FACT_KEYS)
    assert files_before < set(read_fact_keys(stocked).inputFiles())


def test_facts_are_rebuilt_after_failure_or_raw_table_overwrite(spark, stocked):
    second_delivery_df = make_incoming_csv_df(spark, 2, 2, [(1, 9), (2, 9)])
    with patch.object(building, "note_sources", side_effect=OSError), pytest.raises(
        OSError
    ):
        add_deliveries(second_delivery_df, stocked)
    add_deliveries(second_delivery_df, stocked)
    assert_rows_equal(read_fact_keys(stocked), ALL_FACT_KEYS)

    load_deliveries(second_delivery_df, stocked)
    add_deliveries(second_delivery_df, stocked)
    assert_rows_equal(read_fact_keys(stocked), [(2, 9)])
