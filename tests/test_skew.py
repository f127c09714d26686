"""Check block-wise running totals, ranks and quantiles against single-threaded reference results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from lapsewise.operators.quantiles import compute_exact_quantiles
from lapsewise.operators.skew import (
    BLOCK,
    compute_sampling_cutoffs,
    assign_range_blocks,
    repeat_rows,
    salted_join,
    with_rank,
    with_running_aggregates,
)
from lapsewise.runtime.literals import literal_table
from tests.support import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key int, turn int, amount bigint, level int"


@pytest.fixture
def skewed_rows():
    rng = random.Random(2)
    return [
        (
            rng.choice([0, 0, rng.randrange(40)]),
            turn,
            rng.randint(-5, 9),
            rng.randrange(999),
        )
        for turn in range(-300, 300)
    ]


@pytest.mark.parametrize("fitted", [True, False])
def test_running_totals_carry_across_block_boundaries(spark, skewed_rows, fitted):
    block_expr = None if fitted else shiftright("turn", 4)
    df = literal_table(spark, skewed_rows, SCHEMA)
    expected = []
    for key, turn, *_ in skewed_rows:
        group_rows = [row for row in skewed_rows if row[0] == key]
        preceding_rows = [row for row in group_rows if row[1] < turn]
        running_max = max((row[3] for row in preceding_rows), default=None)
        expected.append(
            (
                turn,
                sum(r[2] for r in preceding_rows),
                sum(r[2] for r in group_rows),
                running_max,
            )
        )

    actual = with_running_aggregates(
        df, ["key"], ["turn"], ["amount"], ["level"], block_expr, totals=True
    )
    assert_rows_equal(
        actual.select("turn", "amount_before", "amount_total", "level_before"), expected
    )
    without_totals = with_running_aggregates(
        df, ["key"], ["turn"], ["amount"], ["level"], block_expr
    )
    assert_rows_equal(without_totals, collect_sorted_rows(actual.drop("amount_total")))


def test_ranks_globally_without_partition_keys(spark, skewed_rows):
    ranked = with_rank(literal_table(spark, skewed_rows, SCHEMA), [], [desc("turn")])
    expected = [(row[1], 300 - row[1], 600) for row in skewed_rows]
    assert_rows_equal(ranked.select("turn", "rank", "group_size"), expected)


def test_hot_key_is_distributed_across_blocks(spark, skewed_rows):
    blocks = assign_range_blocks(
        literal_table(spark, skewed_rows, SCHEMA), ["key", "turn"]
    )
    assert (
        max(Counter(collect_sorted_rows(blocks.select(BLOCK))).values())
        < len(skewed_rows) / 4
    )


def test_hot_key_stays_distributed_when_input_is_broadcastable(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = literal_table(session, [(0, turn) for turn in range(800)], "key int, turn int")
    ranked = with_rank(df, ["key"], ["turn"], block=shiftright("turn", 3))
    rows_per_task = Counter(
        row[-1]
        for row in collect_sorted_rows(ranked.withColumn("task", spark_partition_id()))
    )
    assert max(rows_per_task.values()) < 300


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = literal_table(
        spark, [("a", 0), ("b", 1), ("c", 400_001)], "name string, n bigint"
    )
    copies = repeat_rows(counts, "n").withColumn("task", spark_partition_id())
    summary = copies.groupBy("name").agg(
        count("*"), count_distinct("copy"), F.max("copy"), count_distinct("task") > 4
    )
    assert_rows_equal(
        summary, [("b", 1, 1, 0, False), ("c", 400_001, 400_001, 400_000, True)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, skewed_rows, how
):
    skewed_df = literal_table(spark, [*skewed_rows, (None, 0, 0, 0)], SCHEMA)
    skewed_df = skewed_df.withColumn("_salt", lit(1))
    lookup_rows = [(0, "hot"), (1, "a"), (1, "b"), (None, "c")]
    lookup_df = literal_table(spark, lookup_rows, "key int, name string")
    joined = salted_join(skewed_df, lookup_df, ["key"], ["turn"], how)
    assert_rows_equal(
        joined, collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    )
    assert (
        max(Counter(collect_sorted_rows(joined.select(spark_partition_id()))).values())
        < 250
    )


def test_sampling_cutoffs_give_exact_sample_sizes(spark):
    df = spark.range(20_000).select(
        (col("id") % 2).alias("side"), xxhash64("id").alias("x")
    )
    odd_id_hashes = [x for side, x in collect_sorted_rows(df) if side == 1]
    quotas = [(1, 0), (1, 1), (1, 777), (1, 10_000), (1, 10**6), (5, 3)]
    expected = [
        None,
        odd_id_hashes[0],
        odd_id_hashes[776],
        odd_id_hashes[-1],
        odd_id_hashes[-1],
        None,
    ]
    assert compute_sampling_cutoffs(df, col("x"), col("side"), quotas) == expected


def test_quantiles_interpolate_like_numpy(spark):
    rng = random.Random(6)
    rows = [
        (rng.gauss(0, 1e6), rng.choice([1, 1, 1, 2, 30]), None, None)
        for _ in range(503)
    ]
    schema = "spread double, tied int, one double, no double"
    df = literal_table(spark, [*rows, (math.nan, None, 4.5, None)], schema)
    actual = compute_exact_quantiles(df, df.columns, 10)
    for index, name in enumerate(["spread", "tied"]):
        expected = np.percentile([row[index] for row in rows], range(0, 101, 10))
        assert actual[name] == pytest.approx(expected.tolist(), rel=1e-9)
    assert (actual["one"], actual["no"]) == ([4.5] * 11, [])
