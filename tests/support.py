"""Helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pytest

from lapsewise.runtime.files import Journal
from lapsewise.runtime.literals import literal_table
from lapsewise.schemas import FEATURE_SCHEMA, GAP, MESSAGE_SCHEMA, ORDERS
from lapsewise.sources.tables import INPUT_SCHEMAS

DATASET_SCHEMA = f"user_id bigint, {FEATURE_SCHEMA}, churn int"
START_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def day(offset):
    return START_TIME + timedelta(days=offset)


def exact(value):
    return None if value is None else Decimal(str(value))


def collect_sorted_rows(df):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(_arrow_to_tuples(df.toArrow()))


def assert_rows_equal(df, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def open_duckdb(data_dir):
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir, sql):
    return _arrow_to_tuples(open_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_matches_sql(df, data_dir, sql):
    expected = open_duckdb(data_dir).sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, _arrow_to_tuples(expected))


def make_order_rows(histories):
    """Build order rows, numbered from 1, from each customer's list of gaps between orders."""
    return [
        (
            100 * user_id + order_number,
            user_id,
            "prior",
            order_number,
            1,
            10,
            exact(gap),
        )
        for user_id, gaps in histories.items()
        for order_number, gap in enumerate(gaps, start=1)
    ]


def make_orders_df(spark, histories):
    return literal_table(spark, make_order_rows(histories), ORDERS.schema)


def make_event_payload(user_id, order_number, gap=None):
    return json.dumps(
        {"user_id": user_id, "order_number": order_number, GAP: gap}
    ).encode()


def make_messages_df(spark, payloads):
    rows = [
        (message_id, day(0), None, payload)
        for message_id, payload in enumerate(payloads)
    ]
    return literal_table(spark, rows, MESSAGE_SCHEMA)


def pairwise_auc(predictions):
    """Compute ROC AUC from ``(score, label)`` pairs by brute-force pairwise comparison."""
    predictions = list(predictions)
    positives = [score for score, label in predictions if label == 1]
    negatives = [score for score, label in predictions if label == 0]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


@contextmanager
def stopping_after(commits):
    """Inject a failure right after ``commits`` commits and assert that the enclosed job fails."""
    original_append = Journal.append
    commit_counter = count(1)

    def append_and_maybe_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        if next(commit_counter) == commits:
            raise RuntimeError("simulated stop")

    with patch.object(Journal, "append", append_and_maybe_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each Spark stage run in the block."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isDefined():
            stages.append(sc.statusStore().lastStageAttempt(stage_id))


def _arrow_to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_rows(rows):
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
