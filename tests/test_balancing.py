"""Tests for SMOTE's nearest-neighbour search against a brute-force reference."""

from statistics import mean

import numpy as np
import pytest
from lapsewise.queries import modelling
from tests.support import assert_rows_equal, collect_sorted_rows

COORDINATE_COLUMNS = ["a", "b", "c", "d", "e"]


def brute_force_knn(points, k=5):
    """Return ``(id, rank, neighbour id, distance)`` rows for a dict of coordinates keyed by id."""
    ids = sorted(points)
    coords = np.array([points[point_id] for point_id in ids], dtype=float)
    rows = []
    for index, point_id in enumerate(ids):
        distances = np.sqrt(((coords - coords[index]) ** 2).sum(axis=1))
        neighbours = [
            i for i in np.argsort(distances, kind="stable")[: k + 1] if i != index
        ]
        rows += [
            (point_id, rank, ids[i], distances[i])
            for rank, i in enumerate(neighbours[:k], start=1)
        ]
    return rows


def get_churner_features(dataset_rows):
    return {row[0]: row[1:6] for row in dataset_rows if row[-1] == 1}


@pytest.fixture(scope="module")
def cloud():
    """Generate a Gaussian cluster, a grid with tied distances, duplicate points and outliers."""
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(10, 4, (1500, 5)),
        rng.integers(0, 3, (900, 5)),
        np.full((1200, 5), 30),
        rng.normal(0, 1e6, (4, 5)),
    ]
    return {
        2**62 - 7 * i: tuple(point)
        for i, point in enumerate(np.vstack(groups).tolist())
    }


def test_smote_neighbours_match_brute_force(spark, shop, dataset_rows):
    assert_rows_equal(
        modelling.smote_neighbours(spark, shop),
        brute_force_knn(get_churner_features(dataset_rows)),
    )


def test_approx_smote_neighbours_have_high_recall(spark, shop, dataset_rows):
    points = get_churner_features(dataset_rows)
    kth_distances = {row[0]: row[3] for row in brute_force_knn(points)}
    actual = collect_sorted_rows(modelling.smote_neighbours_approx(spark, shop))
    assert len({(row[0], row[2]) for row in actual}) == len(actual) == 5 * len(points)
    for user_id, _, neighbour_id, distance in actual:
        assert user_id != neighbour_id
        assert distance == pytest.approx(
            np.linalg.norm(np.subtract(points[user_id], points[neighbour_id]))
        )
    assert mean(float(row[3] <= kth_distances[row[0]] + 1e-9) for row in actual) >= 0.9
