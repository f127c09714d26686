"""Bulk loading and top-k search for one bounded subtree of an M-tree.

Each vector is lifted onto a sphere centred at the origin by prepending one coordinate. For queries
that coordinate is zero, which reduces maximum inner product search to nearest-neighbour search.
"""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa

from lapsewise.llm.kernels.arrays import run_bounds, as_contiguous_array

NO_CHILD = -1

# Distances come from differences of squares, whose rounding errors stay far below this fraction of
# the vector norms. Every bound is relaxed by this tolerance, so rounding never prunes a tie.
_BOUND_TOLERANCE = 1e-6

_INT64_INFO = np.iinfo(np.int64)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack integer vectors as matrix rows, zero-padded to the longest vector."""
    lengths = (vectors := as_contiguous_array(vectors)).value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def lift_to_sphere(vectors: np.ndarray, sphere_radius: float = 0.0) -> np.ndarray:
    """Lift vectors onto a sphere. The default radius prepends a zero, as needed for queries."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    return np.column_stack(
        [np.sqrt(np.maximum(sphere_radius**2 - squared_norms, 0)), vectors]
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(
        axis=1
    )
    return np.sqrt(np.maximum(squared_norm_sums - 2 * _inner_products(left, right), 0))


def pruning_tolerance(query_points: np.ndarray, sphere_radius: float) -> np.ndarray:
    """Return the rounding tolerance to add to each query's pruning bounds."""
    return _BOUND_TOLERANCE * (sphere_radius + np.linalg.norm(query_points, axis=1))


def load(rows: pa.Table, sphere_radius: float, page_size: int) -> pa.Table:
    """Bulk-load the rows into pages, and return one row per entry, ordered by page.

    Each entry is an input row plus its ``page`` and its ``parent_distance`` from the parent routing
    object. A routing entry also has its ``child`` page and the covering ``radius`` of its
    subtree.
    """
    points = lift_to_sphere(to_padded_matrix(rows["vector"]), sphere_radius)
    rng = np.random.default_rng(0)
    pages = [(np.arange(len(points)), np.zeros(len(points)))]
    entries = []
    for page, (members, parent_dists) in enumerate(pages):
        radius = np.zeros(len(members))
        child = np.full(len(members), NO_CHILD)
        if len(members) > page_size:
            fan_out = min(page_size, 2 * len(members) // page_size)
            pivots = rng.choice(len(members), fan_out, replace=False)
            dists = pairwise_distances(points[members], points[members[pivots]])
            # Jitter spreads duplicate points evenly instead of assigning them all to one subtree.
            nearest = (
                dists + rng.random(dists.shape) * _BOUND_TOLERANCE * (sphere_radius + 1)
            ).argmin(axis=1)
            nearest[pivots] = np.arange(fan_out)
            subtrees = [
                (members[nearest == n], dists[nearest == n, n]) for n in range(fan_out)
            ]
            radius = np.array([pivot_dists.max() for _, pivot_dists in subtrees])
            child = len(pages) + np.arange(fan_out)
            pages += subtrees
            members, parent_dists = members[pivots], parent_dists[pivots]
        entries.append(
            (members, np.full(len(members), page), parent_dists, radius, child)
        )
    members, *columns = map(np.concatenate, zip(*entries))
    table = rows.take(members)
    for name, column in zip(("page", "parent_distance", "radius", "child"), columns):
        table = table.append_column(name, pa.array(column))
    return table


def search(
    entries: pa.Table, queries: pa.Table, sphere_radius: float, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` rows within its ``reach``, and the number of distances computed.

    Pages are visited best-first by their lower distance bound, each once for all queries that have
    not pruned it. A row whose id equals a query's ``skip_id`` is excluded from that query's results.
    """
    entries = entries.sort_by("page")
    vectors = to_padded_matrix(entries["vector"])
    query_vectors = to_padded_matrix(queries["vector"])
    points = lift_to_sphere(vectors, sphere_radius)
    query_points = lift_to_sphere(query_vectors)
    ids, parent_dists, radius, child = (
        entries[name].to_numpy()
        for name in ("vec_id", "parent_distance", "radius", "child")
    )
    page_offsets = run_bounds(entries["page"].to_numpy())
    has_skip_id = queries["skip_id"].is_valid().to_numpy()
    skip_ids = queries["skip_id"].fill_null(0).to_numpy()
    tolerance = pruning_tolerance(query_points, sphere_radius)
    search_radius = queries["reach"].to_numpy() + tolerance
    top_k = _TopK(len(query_points), k, ids)

    zeros = np.zeros(len(query_points))
    tie_breaker = count(1)
    num_distances = 0
    frontier = (
        [(0.0, 0, 0, np.arange(len(query_points)), zeros, zeros)]
        if len(entries)
        else []
    )
    while frontier:
        _, _, page, active, page_lower_bounds, query_parent_dists = heapq.heappop(
            frontier
        )
        slots = np.arange(page_offsets[page], page_offsets[page + 1])
        # Prune entries with the triangle inequality, using only precomputed distances.
        lower_bounds = (
            np.abs(query_parent_dists[:, None] - parent_dists[slots]) - radius[slots]
        )
        is_candidate = (
            np.maximum(lower_bounds, page_lower_bounds[:, None])
            <= search_radius[active, None]
        )
        active = active[is_candidate.any(axis=1)]
        slots = slots[is_candidate.any(axis=0)]
        dists = pairwise_distances(query_points[active], points[slots])
        num_distances += dists.size
        in_range = dists - radius[slots] <= search_radius[active, None]
        if not in_range.any():
            continue
        if child[slots[0]] == NO_CHILD:
            in_range &= ~(
                has_skip_id[active, None] & (skip_ids[active, None] == ids[slots])
            )
            query_mask = in_range.any(axis=1)
            active, scores = active[query_mask], _exact_inner_products(
                query_vectors[active[query_mask]], vectors[slots]
            )
            kth_dists = top_k.offer(
                active, slots, scores, dists[query_mask], in_range[query_mask]
            )
            search_radius[active] = np.minimum(
                search_radius[active], kth_dists + tolerance[active]
            )
            continue
        for column in np.flatnonzero(in_range.any(axis=0)):
            query_mask = in_range[:, column]
            slot = slots[column]
            page_lower_bounds = dists[query_mask, column] - radius[slot]
            child_state = (
                child[slot],
                active[query_mask],
                page_lower_bounds,
                dists[query_mask, column],
            )
            heapq.heappush(
                frontier, (page_lower_bounds.min(), next(tie_breaker), *child_state)
            )

    query_indices, ranks = np.nonzero(np.isfinite(top_k.distance))
    results = {
        "query_id": queries["query_id"].take(query_indices),
        "vec_id": ids[top_k.slot[query_indices, ranks]],
        "copies": entries["copies"].take(top_k.slot[query_indices, ranks]),
        "score": top_k.score[query_indices, ranks],
        "distance": top_k.distance[query_indices, ranks],
    }
    return pa.table(results), num_distances


class _TopK:
    """Running top-k entries per query, by score and then id. Empty ranks have infinite distance."""

    def __init__(self, num_queries: int, k: int, ids: np.ndarray):
        self.slot, self.score = np.zeros((2, num_queries, k), np.int64)
        self.distance = np.full((num_queries, k), np.inf)
        self._ids = ids

    def offer(self, query_indices, slots, scores, dists, is_valid) -> np.ndarray:
        """Merge in the valid candidates and return each query's k-th nearest distance."""
        all_slots = np.hstack(
            [self.slot[query_indices], np.broadcast_to(slots, scores.shape)]
        )
        all_scores = np.hstack([self.score[query_indices], scores])
        all_dists = np.hstack(
            [self.distance[query_indices], np.where(is_valid, dists, np.inf)]
        )
        order = np.lexsort((self._ids[all_slots], ~all_scores, np.isinf(all_dists)))[
            :, : self.slot.shape[1]
        ]
        for target, merged in (
            (self.slot, all_slots),
            (self.score, all_scores),
            (self.distance, all_dists),
        ):
            target[query_indices] = np.take_along_axis(merged, order, axis=1)
        return self.distance[query_indices].max(axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    num_dims = min(left.shape[1], right.shape[1])
    return left[:, :num_dims] @ right[:, :num_dims].T


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products, which stop at the ends of the 64-bit range rather than wrap."""
    max_abs = [np.abs(matrix, dtype=float).max(initial=0) for matrix in (left, right)]
    if max_abs[0] * max_abs[1] * left.shape[1] < _INT64_INFO.max / 2:
        return _inner_products(left, right)
    bigint_products = _inner_products(left.astype(object), right.astype(object))
    return np.clip(bigint_products, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
