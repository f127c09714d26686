"""Check that streaming jobs match batch results regardless of micro-batching or mid-run crashes."""

import os
import time

import pytest
from pyspark.sql.functions import lit

from lapsewise.models.forest import (
    ForestSettings,
    fit_forest,
    prepare_training_examples,
)
from lapsewise.operators.features import build_current_features
from lapsewise.queries import inputs_sql, streams_sql
from lapsewise.queries.inputs import QueryInputs
from lapsewise.queries.streams import stream_dead_letters
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURES, MESSAGE_SCHEMA, REQUEST_SCHEMA
from lapsewise.sources.tables import read_table
from lapsewise.sources.topics import FolderTopic, stream_folder
from lapsewise.sources.warehouse import (
    CHURN_DATASET,
    ML,
    Warehouse,
)
from lapsewise.streaming import drift, lapses, orders, scoring
from lapsewise.streaming.runner import await_job
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_event_payload,
    collect_sorted_rows,
    fetch_sql_rows,
    stopping_after,
)


@pytest.fixture(scope="module")
def scattered(spark, shop, tmp_path_factory):
    """Write the shop's messages and requests to three files each, ignoring timestamp order."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name in ("order_messages", "predict_requests"):
        read_table(spark, shop, name).repartition(3).write.parquet(str(data_dir / name))
    return data_dir


@pytest.fixture
def messages(spark, scattered):
    return FolderTopic(str(scattered / "order_messages"), files_per_batch=1).stream(
        spark
    )


@pytest.fixture
def requests(spark, scattered):
    return stream_folder(spark, str(scattered / "predict_requests"), REQUEST_SCHEMA, 1)


@pytest.fixture
def model(dataset, warehouse):
    fitted_model = fit_forest(
        prepare_training_examples(dataset), ForestSettings(trees=5, max_depth=3)
    )
    warehouse.models().publish(fitted_model, {})
    return fitted_model


def run_with_crash_and_restart(start_job, stream, warehouse, commits=2):
    """Crash the job after a write whose batch Spark has not yet committed, then restart it."""
    with stopping_after(commits):
        await_job(start_job(stream, warehouse))
    await_job(start_job(stream, Warehouse(warehouse.spark, warehouse.root)))


def expected_dead_letters(shop):
    validated_sql = inputs_sql.VALIDATED_MESSAGES
    rejected_sql = f"SELECT message_id, received_at, raison, payload FROM ({validated_sql}) WHERE raison > ''"
    return [
        (*row, None if payload is None else payload.decode("utf-8", "replace"))
        for *row, payload in fetch_sql_rows(shop, rejected_sql)
    ]


def test_dead_letters_match_reference_sql(spark, shop):
    assert_rows_equal(stream_dead_letters(spark, shop), expected_dead_letters(shop))


@pytest.mark.parametrize(
    "start, table, sql",
    [
        (
            orders.start_hourly_traffic,
            orders.HOURLY_TRAFFIC,
            streams_sql.STREAM_INGEST_COUNTS,
        ),
        (
            orders.start_unique_orders,
            orders.UNIQUE_ORDERS,
            streams_sql.STREAM_UNIQUE_ORDERS,
        ),
        (
            orders.start_features,
            orders.LIVE_FEATURES,
            streams_sql.STREAM_SCORING_FEATURES,
        ),
    ],
    ids=["traffic", "unique orders", "features"],
)
def test_stateful_jobs_match_sql_after_restart(
    shop, messages, warehouse, start, table, sql
):
    run_with_crash_and_restart(start, messages, warehouse)
    assert_matches_sql(warehouse.live(table).read(), shop, sql)


@pytest.mark.parametrize("commits", [3, 4])
def test_lapse_alerts_match_sql_after_restart(shop, messages, warehouse, commits):
    run_with_crash_and_restart(lapses.start_lapse_alerts, messages, warehouse, commits)
    assert_matches_sql(
        lapses.read_alerts(warehouse), shop, streams_sql.STREAM_LAPSE_ALERTS
    )


def test_alert_is_raised_closed_and_retracted(spark, tmp_path, warehouse):
    topic = FolderTopic(str(tmp_path / "topic"))

    def send_and_collect_alerts(user_id, received_day):
        message = (
            received_day,
            day(received_day),
            None,
            make_event_payload(user_id, 1),
        )
        literal_table(spark, [message], MESSAGE_SCHEMA).write.mode("append").parquet(
            topic.path
        )
        await_job(lapses.start_lapse_alerts(topic.stream(spark), warehouse))
        return collect_sorted_rows(lapses.read_alerts(warehouse))

    assert send_and_collect_alerts(user_id=1, received_day=0) == []
    assert send_and_collect_alerts(user_id="nobody", received_day=99) == []
    assert send_and_collect_alerts(user_id=2, received_day=30) == [
        (1, day(0), day(30), None)
    ]
    assert send_and_collect_alerts(user_id=1, received_day=40) == [
        (1, day(0), day(30), day(40))
    ]
    assert send_and_collect_alerts(user_id=1, received_day=20) == []


def test_request_scoring_matches_batch_after_restart(
    spark, shop, requests, warehouse, model
):
    inputs = QueryInputs(spark, shop)
    run_with_crash_and_restart(
        scoring.start_request_scoring, requests, warehouse, commits=3
    )
    rejected = inputs.checked_requests().dropna(subset="problem")
    responses = model.advise(inputs.requests())
    assert_rows_equal(
        warehouse.live(scoring.RESPONSES).read(),
        collect_sorted_rows(responses.drop(*FEATURES)),
    )
    assert_rows_equal(
        warehouse.live(scoring.REJECTED_REQUESTS).read(),
        collect_sorted_rows(rejected.drop(*FEATURES)),
    )


def test_customer_risk_leaves_no_stale_score(spark, shop, messages, warehouse, model):
    run_with_crash_and_restart(scoring.start_customer_risk, messages, warehouse)
    expected = model.advise(build_current_features(QueryInputs(spark, shop).events()))
    assert_rows_equal(
        warehouse.live(scoring.LIVE_RISK).read(), collect_sorted_rows(expected)
    )


def test_drift_monitor_keeps_initial_baseline_after_restart(
    shop, dataset, requests, warehouse
):
    warehouse.replace(ML, CHURN_DATASET, dataset)
    with stopping_after(commits=2):
        await_job(drift.start_drift_monitor(requests, warehouse))
    warehouse.replace(ML, CHURN_DATASET, dataset.withColumn("cadence_moy", lit(1.0)))
    await_job(drift.start_drift_monitor(requests, warehouse))
    weekly_drift = warehouse.live(drift.WEEKLY_DRIFT).read()
    assert_matches_sql(weekly_drift, shop, streams_sql.STREAM_DRIFT_MONITOR)


def test_output_table_is_readable_while_job_is_running(shop, messages, warehouse):
    job = orders.start_hourly_traffic(messages, warehouse, every="100 milliseconds")
    try:
        job.processAllAvailable()
        hourly_traffic = warehouse.live(orders.HOURLY_TRAFFIC).read()
        assert_matches_sql(hourly_traffic, shop, streams_sql.STREAM_INGEST_COUNTS)
        assert job.isActive
    finally:
        job.stop()
