"""Tests that water-filling matches iterative redistribution and that samples meet their targets."""

import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.llm import mixing
from lapsewise.llm.mixing import assign_cyclic_weights, plan_mix
from lapsewise.runtime.literals import literal_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    has_no_python_udfs,
    with_clashing_columns,
    tokenize_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

WEIGHT_SCHEMA = "source string, weight double"


def redistribute(sizes, weights, max_epochs=3):
    targets, remaining_budget, uncapped = {}, sum(sizes.values()), set(sizes)
    while uncapped:
        shares = {
            s: remaining_budget * weights[s] / sum(weights[o] for o in uncapped)
            for s in uncapped
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if shares[s] > max_epochs * sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        remaining_budget, uncapped = remaining_budget - sum(
            capped.values()
        ), uncapped - set(capped)
    return targets


def assert_valid_allocation(allocation, rows):
    lengths = defaultdict(list)
    for row in rows:
        lengths[row[3]].append(len(tokenize_text(row[1])))
    sources = sorted(lengths, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = redistribute(
        {source: sum(doc_lengths) for source, doc_lengths in lengths.items()}, weights
    )
    actual_rows = allocation.collect()
    sampled_sizes = Counter()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        epochs = row.target / max(row.source_size, 1)
        assert row.source_size == sum(lengths[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size
        assert abs(row.copies - epochs) <= 1 and row.copies <= 3
        sampled_sizes[row.source] += row.taken
    return {
        source: abs(sampled_sizes[source] - targets[source]) / max(1, *lengths[source])
        for source in sources
    }


@pytest.fixture(scope="module")
def uneven():
    """Return skewed rows: one source has half, and many small ones hit the epoch cap in turn."""
    rng = random.Random(17)
    sources = [
        rng.choice(["big", f"s{int(rng.paretovariate(0.7))}"]) for _ in range(3000)
    ]
    return [
        (doc_id, "w " * rng.randrange(60), "en", source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_targets_are_met_within_half_a_document(spark, uneven, capsys):
    docs = documents(spark, uneven)
    allocation = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).allocation()
    assert max(assert_valid_allocation(allocation, uneven).values()) <= 0.55
    assert has_no_python_udfs(allocation, capsys)


def test_mix_is_deterministic_for_a_given_seed(spark, uneven):
    docs = documents(spark, uneven)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mix = plan_mix(docs, weights)
    expected_copies = Counter(
        dict(collect_sorted_rows(mix.allocation().select("doc_id", "copies")))
    )
    assert (
        Counter(row[0] for row in collect_sorted_rows(mix.documents()))
        == expected_copies
    )
    with patch.object(mixing, "_BROADCAST_BYTES", 0):
        repartitioned_result = plan_mix(docs.repartition(5), weights).documents()
    assert collect_sorted_rows(repartitioned_result) == collect_sorted_rows(
        mix.documents()
    )
    assert collect_sorted_rows(
        plan_mix(docs, weights, seed=1).allocation()
    ) != collect_sorted_rows(mix.allocation())


def test_matches_hand_computed_allocation(spark):
    """With a budget of 120, source a's share of 75 is capped at 30, then b's share of 60 at 45."""
    sources = ["a"] * 10 + ["b"] * 15 + [None] * 90 + ["unwanted"] * 5
    docs = documents(
        spark, [(doc_id, "x", "en", source) for doc_id, source in enumerate(sources)]
    )
    weight_rows = [("a", 2.0), ("a", 3.0), ("b", 2.0), (None, 1.0), ("z", 9.0)]
    weights = literal_table(spark, weight_rows, WEIGHT_SCHEMA)

    def compute_totals(**options):
        allocation = plan_mix(
            docs, weights, size=col("n_chars"), **options
        ).allocation()
        return allocation.groupBy("source", "target").agg(F.sum("taken"))

    assert_rows_equal(
        compute_totals(),
        [("a", 30, 30), ("b", 45, 45), (None, 45, 45), ("unwanted", 0, 0)],
    )
    expected = [("a", 14, 14), ("b", 21, 21), (None, 126, 126), ("unwanted", 0, 0)]
    assert_rows_equal(compute_totals(budget=1e9, max_epochs=1.4), expected)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mix = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert (
        max(assert_valid_allocation(mix.allocation(), make_edge_case_rows()).values())
        <= 1
    )
    assert mix.documents().columns == docs.columns
    assert_extra_columns_preserved(mix.documents())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_corpus_produces_empty_mix(spark, rows):
    docs = documents(spark, rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert collect_sorted_rows(mix.allocation().select("target", "taken")) == [
        (0, 0)
    ] * len(rows)
    assert mix.documents().count() == 0


def test_empty_documents_in_capped_source_respect_max_epochs(spark):
    docs = documents(
        spark, [(0, "some words"), *[(doc_id, "") for doc_id in range(1, 40)]]
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]), budget=100, max_epochs=3)
    assert collect_sorted_rows(mix.allocation().select("copies").distinct()) == [(3,)]
