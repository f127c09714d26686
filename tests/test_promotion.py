"""Tests for AUC extraction and champion/challenger promotion over long run histories."""

import csv
import math
import random
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.kernels.succession import outcomes
from lapsewise.operators import promotion
from lapsewise.operators.promotion import (
    POLICIES,
    extract_auc_metric,
    replay_promotions,
)
from lapsewise.operators.skew import BLOCK
from lapsewise.runtime.literals import literal_table
from lapsewise.sources.tables import INPUT_SCHEMAS
from tests.support import assert_rows_equal, day

TRAINING_RUNS_SCHEMA = INPUT_SCHEMAS["training_runs"]

# Synthetic metrics files, several of them intentionally malformed.
EXPECTED_METRIC_BY_JSON = {
    '{"auc": 0.7079}': ("auc", 0.7079),
    '{"auc": 1}': ("auc", 1.0),
    '{"z_auc": 0.6, "auc": 0.7}': ("z_auc", 0.6),
    '{"auc": 7, "ROC_AUC": 8e-1}': ("ROC_AUC", 0.8),
    '{"auc": 0, "b_auc": 0.6, "auc": 0.9}': ("auc", 0.9),
    '{"auc": 0.9, "b_auc": 0.6, "auc": null}': ("b_auc", 0.6),
    '{"a": {"x": 1, "x": 2}, " \\"Auc\\" ": 0.5}': (' "Auc" ', 0.5),
    '{"auc": "0.7", "auc2": true, "auc3": [0.7], "inner": {"auc": 0.7}}': (None, None),
    '{"auc": 0.7} x': (None, None),
    '{"auc": 0.7, "loss": NaN}': (None, None),
    '[{"auc": 0.7}]': (None, None),
    "null": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_extracts_auc_metric(spark):
    json_df = literal_table(
        spark, [(text,) for text in EXPECTED_METRIC_BY_JSON], "text string"
    )
    actual = json_df.withColumn("metric", extract_auc_metric(col("text"))).select(
        "text", "metric.*"
    )
    assert_rows_equal(
        actual, [(text, *metric) for text, metric in EXPECTED_METRIC_BY_JSON.items()]
    )


METRIC_VALUES = st.integers(0, 6).map(float)
THRESHOLDS = METRIC_VALUES | st.just(-math.inf)


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(METRIC_VALUES, THRESHOLDS), min_size=1, max_size=25), THRESHOLDS
)
def test_block_summary_matches_sequential_replay(runs, initial_threshold):
    champion_index = None
    threshold = initial_threshold
    for index, (score, next_threshold) in enumerate(runs):
        if score >= threshold:
            champion_index, threshold = index, next_threshold
    summary = outcomes(*zip(*runs))
    assert (
        next((index for score, index in summary if score >= initial_threshold), None)
        == champion_index
    )


@pytest.mark.usefixtures("many_partitions")
def test_replays_promotions_across_many_blocks(spark):
    rng = random.Random(8)
    runs = []
    for index in range(2000):
        auc = rng.gauss(0.7, 0.02)
        recorded_auc = None if rng.random() < 0.02 else round(auc, 3)
        runs.append(
            (2**60 + index, rng.choice([5, 5, 5, rng.randrange(10)]), auc, recorded_auc)
        )
    expected = []
    for policy, tolerance in POLICIES.items():
        champions = {}
        for run_id, model_id, auc, recorded_auc in runs:
            champion_run_id, champion_auc = champions.get(model_id, (None, None))
            is_promoted = champion_auc is None or auc >= champion_auc - tolerance
            expected.append(
                (
                    policy,
                    run_id,
                    champion_run_id,
                    champion_auc,
                    "PROMU" if is_promoted else "REJETE",
                )
            )
            if is_promoted:
                champions[model_id] = (run_id, recorded_auc)

    rows = [
        (
            run_id,
            model_id,
            day(index // 3),
            None,
            auc,
            recorded_auc and f'{{"auc": {recorded_auc}}}',
        )
        for index, (run_id, model_id, auc, recorded_auc) in enumerate(runs)
    ]
    actual = replay_promotions(
        literal_table(spark, rows[::-1], TRAINING_RUNS_SCHEMA), POLICIES
    )
    columns = ["policy", "run_id", "champion_run_id", "auc_champion", "decision"]
    assert_rows_equal(actual.select(*columns), expected)


@pytest.mark.parametrize("size", [3000, 12_000])
def test_block_size_stays_bounded_as_run_count_grows(spark, size):
    rows = [
        (run_id, 1, day(0), None, 0.7 + run_id % 2, '{"auc": 0.9}')
        for run_id in range(size)
    ]
    with patch.object(
        promotion, "_replay_blocks", wraps=promotion._replay_blocks
    ) as replay_spy:
        actual = replay_promotions(
            literal_table(spark, rows, TRAINING_RUNS_SCHEMA),
            {"strict": 0.0},
            block_rows=300,
        )
    assert actual.filter("decision = 'PROMU'").count() == size // 2 + 1
    assert (
        replay_spy.call_args.args[0]
        .groupBy(BLOCK)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 450
    )
