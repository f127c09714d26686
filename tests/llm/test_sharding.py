"""Test Hilbert curve invariants, shard balance and file pruning."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from lapsewise.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from lapsewise.runtime.literals import literal_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    has_no_python_udfs,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def assert_balanced_contiguous_shards(sharded, shards):
    rows = collect_sorted_rows(sharded.select("shard", "slot", "curve_index"))
    sizes = Counter(row[0] for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(shards) for slot in range(sizes[shard])
    ]
    assert [row[:2] for row in rows] == expected_slots
    assert max(sizes.values()) - min(sizes[shard] for shard in range(shards)) <= 1
    assert all(previous[2] <= current[2] for previous, current in pairwise(rows))


@pytest.fixture
def scattered(spark):
    rng = random.Random(16)
    rows = [
        (n, rng.expovariate(1), f"s{rng.randrange(500):03}", rng.randrange(90))
        for n in range(4003)
    ]
    return literal_table(spark, rows, "doc_id bigint, x double, y string, bytes int")


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=dimensions)]
    index = hilbert_index([col("cell")[axis] for axis in range(dimensions)], bits)
    path = collect_sorted_rows(
        literal_table(spark, cells, "cell array<int>").select(index, "cell")
    )
    assert [position for position, _ in path] == list(range(len(cells)))
    for (_, previous), (_, current) in pairwise(path):
        assert sum(abs(a - b) for a, b in zip(previous, current)) == 1


def test_shards_are_balanced_and_contiguous_for_any_partitioning(scattered, capsys):
    sharded = assign_hilbert_shards(scattered, ["x", "y"], 16)
    assert_balanced_contiguous_shards(sharded, 16)
    assert collect_sorted_rows(
        assign_hilbert_shards(scattered.repartition(3), ["x", "y"], 16)
    ) == collect_sorted_rows(sharded)
    assert has_no_python_udfs(sharded, capsys)


def test_shards_are_balanced_by_weight(scattered):
    totals = defaultdict(int)
    for row in assign_hilbert_shards(
        scattered, ["bytes"], 7, weight=col("bytes")
    ).collect():
        totals[row.shard] += row.bytes
    assert len(totals) == 7 and all(
        abs(n - sum(totals.values()) / 7) < 90 for n in totals.values()
    )


def test_filter_on_either_dimension_prunes_most_files(scattered, tmp_path):
    sharded = assign_hilbert_shards(scattered, ["x", "y"], 64)
    shard_stats = write_shards(sharded, str(tmp_path / "shards"), ["x", "y"]).collect()
    assert sum(shard.n_rows for shard in shard_stats) == 4003
    assert sum(shard.x_min <= 0.35 <= shard.x_max for shard in shard_stats) <= 16
    assert sum(shard.y_min <= "s333" <= shard.y_max for shard in shard_stats) <= 16


def test_shards_are_balanced_when_all_rows_share_one_cell(spark):
    docs = documents(spark, [(n, "same") for n in range(100)])
    assert_balanced_contiguous_shards(
        assign_hilbert_shards(docs, ["source", "n_chars"], 16), 16
    )


def test_duplicate_rows_are_ranked_across_multiple_partitions(spark):
    docs = spark.range(0, 4000, numPartitions=16).selectExpr(
        "7 AS doc_id", "'web' AS source"
    )
    sharded = assign_hilbert_shards(docs, ["source"], 3)
    assert_balanced_contiguous_shards(sharded, 3)
    partition_sizes = Counter(
        partition_id
        for _, partition_id in collect_sorted_rows(
            sharded.select("slot", spark_partition_id())
        )
    )
    assert max(partition_sizes.values()) <= 2000


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_handles_edge_case_rows(spark, shards):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    docs = docs.withColumn("no", lit(None).cast("date"))
    sharded = assign_hilbert_shards(docs, ["source", "n_chars", "a.b", "no"], shards)
    assert sharded.count() == len(make_edge_case_rows())
    assert_balanced_contiguous_shards(sharded, shards)
    assert_extra_columns_preserved(sharded, ["shard", "slot"])


def test_handles_empty_input(spark):
    assert assign_hilbert_shards(documents(spark, []), ["source"], 16).count() == 0
