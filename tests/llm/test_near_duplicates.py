"""Test the Jaccard join against brute force and connected components against a graph traversal."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from lapsewise.llm import shingle_sets
from lapsewise.llm.components import find_connected_components
from lapsewise.llm.kernels.shingles import scan_inverted_lists
from lapsewise.llm.near_duplicates import JaccardJoin
from lapsewise.llm.set_join import choose_boundary, find_similar_sets
from lapsewise.llm.shingle_sets import profile_texts
from lapsewise.runtime.literals import literal_table
from lapsewise.runtime.scratch import materialize
from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    tokenize_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

JACCARD_THRESHOLD = Fraction(4, 5)


def shingles(text, width):
    words = tokenize_text(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_rows(rows, join):
    """Return each row's shingle set size and the indices of the rows similar to it."""
    sets = [shingles(row[1], join.width) for row in rows]
    threshold = Fraction(str(join.threshold))
    adjacency = [set() for _ in rows]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            adjacency[i].add(j)
            adjacency[j].add(i)
    return [len(shingle_set) for shingle_set in sets], adjacency


def find_connected_component(start, adjacency):
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def expected_groups(rows, join):
    sizes, adjacency = find_similar_rows(rows, join)
    for index, row in enumerate(rows):
        group = find_connected_component(index, adjacency)
        ids = [rows[member][0] for member in group if rows[member][0] is not None]
        yield row[0], sizes[index], min(ids, default=None), len(group)


@pytest.fixture(scope="module")
def families():
    """Generate edit chains of varying text length and one large group of borderline matches."""
    rng = random.Random(6)
    boilerplate, texts = prose(rng, 12), []
    for length in [1, 2, 4, 5, 6, 8, 9, 10, 14, 20, 30, 50, 80, 150, 400] * 2:
        texts.append(f"{rng.choice(['', boilerplate])} {prose(rng, length)}")
        for _ in range(4):
            extended = f"{texts[-1]} {prose(rng, 1 + length // 8)}"
            texts.append(
                rng.choice(
                    [extended, apply_random_edits(rng, texts[-1], 1 + length // 60)]
                )
            )
    original = prose(rng, 90)
    texts += [apply_random_edits(rng, original, rng.randint(2, 3)) for _ in range(120)]
    texts += [text.upper().replace(" ", "\n ") for text in rng.sample(texts, 20)]
    return list(zip(rng.sample(range(-999, 999), len(texts)), texts))


JOINS = [
    JaccardJoin(),
    JaccardJoin(boundary=0, block_bytes=3000, tile_elements=900),
    JaccardJoin(boundary=28, tile_elements=400),
    JaccardJoin(boundary=1000),
    JaccardJoin(threshold=0.4, width=2, boundary=9, tile_elements=2000),
    JaccardJoin(threshold=1.0, width=1),
]


@pytest.mark.parametrize("join", JOINS)
def test_groups_match_brute_force_for_any_boundary(spark, families, join):
    assert_rows_equal(
        join.groups(documents(spark, families)), expected_groups(families, join)
    )


@pytest.mark.parametrize("join", JOINS[1:5])
def test_link_counts_match_brute_force(spark, families, join):
    sizes, adjacency = find_similar_rows(families, join)
    expected = [
        (row[0], size, len(neighbors))
        for row, size, neighbors in zip(families, sizes, adjacency)
    ]
    assert_rows_equal(join.link_counts(documents(spark, families)), expected)


def test_shingle_frequencies_are_independent_of_pool_size(spark, families):
    docs = documents(spark, families)
    expected = collect_sorted_rows(profile_texts(docs, 5, JACCARD_THRESHOLD, 14))
    with patch.object(shingle_sets, "_BLOCKS_PER_POOL", 3):
        assert_rows_equal(profile_texts(docs, 5, JACCARD_THRESHOLD, 14), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(15)]
    rows = [
        (n, " ".join(words[:length]))
        for n, length in enumerate([12, 14, 10, 0], start=1)
    ]
    members, edges = JaccardJoin().pairs(documents(spark, rows))
    keys = dict(collect_sorted_rows(members.select("doc_id", "set_key")))
    assert (
        collect_sorted_rows(edges) == [tuple(sorted([keys[1], keys[2]]))]
        and keys[4] is None
    )


@pytest.mark.usefixtures("many_partitions")
def test_handles_edge_case_rows(spark):
    join = JaccardJoin()
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert_rows_equal(join.groups(docs), expected_groups(make_edge_case_rows(), join))
    deduplicated = join.deduplicate(docs)
    ids = [None, None, -(2**63), 1, 1, 3, 4, 5, 6, 8, 9, 2**63 - 1]
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated.select("doc_id")
    ) == [(n,) for n in ids]
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert JaccardJoin().groups(documents(spark, [])).count() == 0


def test_spanning_edge_count_is_linear_in_near_duplicates(spark):
    rng = random.Random(7)
    original = prose(rng, 120)
    rows = [
        (0, original),
        *[
            (n, f"{apply_random_edits(rng, original, 1)} tail{n}")
            for n in range(1, 600)
        ],
    ]
    sets = materialize(profile_texts(documents(spark, rows), 5, JACCARD_THRESHOLD, 8))
    assert (
        599
        <= find_similar_sets(sets, JACCARD_THRESHOLD, 0, 2**17, spanning=True).count()
        < 6 * 600
    )


def test_tile_spanning_edges_are_independent_of_row_order():
    rows = [
        {"set_key": bytes([n]), "size": 20, "shared": [*range(19), 100 + n]}
        | dict.fromkeys(("probing", "listed"), True)
        for n in range(9)
    ]
    forward_edges, reverse_edges = (
        pa.Table.from_batches(
            scan_inverted_lists(
                pa.Table.from_pylist(ordered_rows), JACCARD_THRESHOLD, spanning=True
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_edges == reverse_edges and len(forward_edges) == 8


def test_boundary_is_chosen_by_estimated_cost(spark):
    def compute_boundary(*set_stats):
        rows = [
            (size, list(range(size)), float(entries)) for size, entries in set_stats
        ]
        df = literal_table(
            spark, rows, "size long, shared array<long>, list_entries double"
        )
        return choose_boundary(df, JACCARD_THRESHOLD)

    assert compute_boundary((10, 6), (1000, 500)) == 0
    assert compute_boundary((10, 90_000), (1000, 90_000)) == 11
    assert compute_boundary((10, 90_000), (1000, 10**9)) == 1001


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(8)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, leaf) for leaf in range(300, 599)],
        (7, 7),
        (1, None),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    adjacency = {node: set() for edge in edges for node in edge}
    for left, right in edges[: 199 + 299] + edges[-200:]:
        adjacency[left].add(right)
        adjacency[right].add(left)
    roots = {node: min(find_connected_component(node, adjacency)) for node in adjacency}
    actual = find_connected_components(
        literal_table(spark, edges, "left int, right int")
    )
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )
