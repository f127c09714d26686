"""Test M-tree search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.llm.kernels import mtree
from lapsewise.llm.vector_search import MTree, quantise
from lapsewise.runtime.literals import literal_table
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows_equal, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows, queries, k, skip_own=True):
    for query_id, query in queries:
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if not (skip_own and vec_id == query_id)
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(n_vectors, cluster_std):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(30, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(0, 30, n_vectors)]
        + rng.normal(0, cluster_std, (n_vectors, 8))
    ).astype(int)


@pytest.fixture(scope="module")
def cloud():
    """Generate clustered, tie-prone low-norm and zero vectors. A third of rows share one vector."""
    grid = np.random.default_rng(3).integers(-1, 2, (300, 8))
    parts = [
        make_clustered_vectors(900, 20),
        grid,
        np.zeros((20, 8), int),
        np.full((600, 8), 350),
    ]
    return list(enumerate(np.vstack(parts).tolist()))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "subtree_rows, page_size, block", [(4096, 64, 2048), (100, 4, 7), (5, 2, 50)]
)
def test_matches_brute_force_for_any_tree_layout(
    spark, cloud, subtree_rows, page_size, block
):
    vectors = literal_table(spark, cloud, VECTOR_SCHEMA)
    tree = MTree.build(vectors, subtree_rows, page_size)
    actual = tree.search(
        vectors.filter("vec_id % 50 = 0"), 10, skip_own=True, block_queries=block
    )
    assert_rows_equal(actual, brute_force(cloud, cloud[::50], 10))
    leaf_entries = tree.entries.filter(col("child") == mtree.NO_CHILD)
    subtree_sizes = leaf_entries.groupBy("branch", "subtree").count()
    total_rows, max_rows = subtree_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == len(cloud) and max_rows <= 1.5 * subtree_rows + 10


def test_stored_bounds_prune_most_distance_computations():
    vectors = make_clustered_vectors(4000, 3)
    rows = pa.table(
        {"vec_id": range(4000), "vector": vectors.tolist(), "copies": [1] * 4000}
    )
    max_norm = np.linalg.norm(vectors, axis=1).max()
    entries = mtree.load(rows, max_norm, 32)
    query = {
        "query_id": [0],
        "vector": rows["vector"][:1],
        "skip_id": [0],
        "reach": [math.inf],
    }
    actual, n_distances = mtree.search(entries, pa.table(query), max_norm, 10)
    assert (
        actual["score"].to_pylist()
        == sorted(vectors[1:] @ vectors[0], reverse=True)[:10]
    )
    assert n_distances < 600 and max(np.bincount(entries["page"])) <= 32


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [5, 5, 5]),
        (5, [2**62, 1]),
        (6, [-(2**63), 0]),
    ]
    duplicate_id_rows = [(4, [5, 5, 5]), (2, [9, 9])]
    rows = [*valid_rows, *duplicate_id_rows, (None, [1, 1]), (7, None), (8, [1, None])]
    vectors = with_clashing_columns(literal_table(spark, rows, VECTOR_SCHEMA))
    tree = MTree.build(vectors, subtree_rows=3, page_size=2)
    assert_rows_equal(
        tree.search(vectors, 10, True),
        brute_force(valid_rows + duplicate_id_rows, valid_rows, 10),
    )
    assert_rows_equal(
        tree.search(vectors, 3),
        brute_force(valid_rows + duplicate_id_rows, valid_rows, 3, skip_own=False),
    )


def test_handles_empty_index_and_empty_queries(spark):
    single_row_df = literal_table(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = literal_table(spark, [], VECTOR_SCHEMA)
    assert MTree.build(empty_df).search(single_row_df, 10).count() == 0
    assert MTree.build(single_row_df).search(empty_df, 10).count() == 0
    assert (
        MTree.build(single_row_df).search(single_row_df, 10, skip_own=True).count() == 0
    )


def test_quantise_scales_values_and_returns_null_for_invalid_vectors(spark):
    rows = [
        [0.5, -0.0001],
        [math.nan],
        [1.0, math.inf],
        [-math.inf],
        [None],
        None,
        [],
        [3e38],
    ]
    df = literal_table(spark, list(enumerate(rows)), "n int, x array<double>")
    actual = [
        row[1] for row in collect_sorted_rows(df.select("n", quantise(col("x"), 1024)))
    ]
    assert actual == [[512, -1], None, None, None, None, None, [], [2**63 - 1]]
