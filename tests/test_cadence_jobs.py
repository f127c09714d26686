"""Tests for order event export, Kafka record conversion and topic address parsing."""

import json
from itertools import groupby

import pytest

from lapsewise.operators.events import EVENT_MEMBERS, encode_orders
from lapsewise.plans.exporting import export_orders
from lapsewise.queries.cadence import order_event_export
from lapsewise.queries.inputs import QueryInputs
from lapsewise.runtime.literals import literal_table
from lapsewise.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.support import (
    assert_rows_equal,
    day,
    make_orders_df,
    collect_sorted_rows,
    fetch_sql_rows,
)


def test_exported_messages_match_source_orders(spark, shop):
    messages_df = order_event_export(spark, shop)
    columns = ", ".join(EVENT_MEMBERS)
    orders_sql = f"SELECT user_id::VARCHAR, {columns}::DOUBLE FROM raw_orders WHERE user_id IS NOT NULL"
    assert_rows_equal(messages_df.drop("payload"), fetch_sql_rows(shop, orders_sql))
    for _, payload, *values in collect_sorted_rows(messages_df):
        assert list(json.loads(payload).items()) == list(zip(EVENT_MEMBERS, values))


@pytest.mark.usefixtures("many_partitions")
def test_export_appends_and_preserves_per_customer_ordering(spark, shop, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    orders_df = QueryInputs(spark, shop).orders()
    n_exported = export_orders(orders_df, topic)
    first_batch = collect_sorted_rows(topic.read(spark))
    assert (
        n_exported
        == len(first_batch)
        == orders_df.filter("user_id IS NOT NULL").count()
    )
    for _, messages in groupby(
        sorted(first_batch, key=lambda row: row[2]), key=lambda row: row[2]
    ):
        order_numbers = [json.loads(row[3])["order_number"] for row in messages]
        assert order_numbers == sorted(order_numbers, key=lambda n: (n is None, n or 0))

    assert export_orders(orders_df.limit(0), topic) == 0
    export_orders(orders_df, topic)
    all_rows = collect_sorted_rows(topic.read(spark))
    assert (
        all_rows[:n_exported] == first_batch
        and len({row[0] for row in all_rows}) == 2 * n_exported
    )


def test_kafka_conversion_round_trip(spark):
    records = to_kafka(encode_orders(make_orders_df(spark, {7: [None, 3]}))).collect()
    kafka_rows = [
        (*record, partition, 5, day(0)) for partition, record in enumerate(records)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages = collect_sorted_rows(from_kafka(literal_table(spark, kafka_rows, schema)))
    assert len({message[0] for message in messages}) == 2
    assert [(m[2], json.loads(m[3])["order_number"]) for m in messages] == [
        ("7", 1),
        ("7", 2),
    ]


def test_open_topic_parses_folder_and_kafka_addresses():
    assert open_topic("some/folder") == FolderTopic("some/folder")
    assert open_topic("kafka://a:9092,b:9092/sales") == KafkaTopic(
        "a:9092,b:9092", "sales"
    )
