"""Exact top-k inner product search with an M-tree (Ciaccia, Patella and Zezula 1997).

An M-tree needs a metric, so vectors are lifted onto a sphere, where maximising the inner product is
equivalent to minimising the Euclidean distance (Bachrach et al. 2014). The root page has a bounded
number of routing objects with covering radii. Under each, rows are hash-partitioned into task-sized
subtrees, which also splits large groups of identical vectors. Subtree pages are stored as a table.

A query first searches one subtree under its nearest routing object. The distance to its k-th hit
there becomes the search radius, which prunes entire root branches and is the initial bound in the
rest. Distances are used only for pruning: hits are scored and ranked with exact integer arithmetic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from lapsewise.llm.kernels import mtree
from lapsewise.operators.skew import top_n_per_group
from lapsewise.runtime.scratch import materialize

_MAX_BRANCHES = 4096
_ROUTING_BATCH_SIZE = 1024
_ROW_SCHEMA = "vec_id long, vector array<long>, copies long, branch long, subtree long"
_ENTRY_SCHEMA = (
    f"{_ROW_SCHEMA}, page long, parent_distance double, radius double, child long"
)
_HIT_SCHEMA = "query_id long, vec_id long, copies long, score long, distance double"


def quantise(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < inf)
    return when(all_finite, transform(doubles, lambda x: floor(x * float(scale))))


@dataclass(frozen=True)
class MTree:
    """An index over rows of ``vec_id`` and an integer ``vector``. Other columns are ignored.

    Rows with a null id, vector or component are excluded from both the index and the queries.
    Shorter vectors are zero-padded. ``root`` has one row per ``branch``, with its covering
    ``radius`` and number of ``subtrees``, and ``routers`` holds the branches' routing objects.
    """

    entries: DataFrame
    root: DataFrame
    routers: np.ndarray
    sphere: float

    @classmethod
    def build(
        cls, vectors: DataFrame, subtree_rows: int = 4096, page_size: int = 64
    ) -> "MTree":
        """Index every row. Sampling is used only to choose the root's routing objects."""
        if page_size < 2 or subtree_rows < 1:
            raise ValueError("a page holds two entries at least, and a subtree one row")
        deduplicated = (
            _filter_valid_vectors(vectors)
            .groupBy("vec_id", "vector")
            .agg(count("*").alias("copies"))
        )
        hashed = materialize(
            deduplicated.withColumn("draw", xxhash64("vec_id", "vector"))
        )
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        n_rows, max_squared_norm = hashed.agg(count("*"), F.max(squared_norm)).first()
        sphere_radius = sqrt(max_squared_norm or 0.0)
        sample = hashed.orderBy("draw").limit(
            min(ceil(n_rows / subtree_rows), _MAX_BRANCHES)
        )
        routers = mtree.lift_to_sphere(
            mtree.to_padded_matrix(sample.toArrow()["vector"]), sphere_radius
        )

        nearest_branch = _nearest_branch(routers, sphere_radius)
        routed = materialize(
            hashed.withColumn("route", nearest_branch)
            .select("*", "route.*")
            .drop("route")
        )
        root = materialize(
            routed.groupBy("branch").agg(
                F.max("distance").alias("radius"),
                F.ceil(count("*") / subtree_rows).alias("subtrees"),
            )
        )

        def bulk_load_subtree(subtree: pa.Table) -> pa.Table:
            return mtree.load(
                subtree.sort_by("draw").drop_columns("draw"), sphere_radius, page_size
            )

        entries = (
            routed.join(broadcast(root), "branch")
            .withColumn("subtree", pmod("draw", "subtrees"))
            .select("vec_id", "vector", "copies", "branch", "subtree", "draw")
            .groupBy("branch", "subtree")
            .applyInArrow(bulk_load_subtree, _ENTRY_SCHEMA)
        )
        return cls(materialize(entries), root, routers, sphere_radius)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = False,
        block_queries: int = 2048,
    ) -> DataFrame:
        """Each query's ``k`` highest inner products, or all if there are fewer.

        The columns are ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, which stops at the
        ends of the 64-bit range. Ties go to the smaller id, and a repeated row is found as often as
        it is there. ``skip_own`` leaves out the rows with the query's id. Of queries that share an
        id, the one with the least vector is asked. A task takes ``block_queries`` at a time. An
        empty index, like no queries, gives no rows.
        """
        routed_queries = materialize(
            _filter_valid_vectors(queries)
            .groupBy(col("vec_id").alias("query_id"))
            .agg(F.min("vector").alias("vector"))
            .withColumn("skip_id", when(lit(skip_own), col("query_id")))
            .withColumn("home", _nearest_branch(self.routers, 0.0)["branch"])
        )
        root = broadcast(self.root)
        initial_subtree = pmod(xxhash64("query_id"), "subtrees")
        initial_assignments = routed_queries.join(
            root, col("home") == col("branch")
        ).withColumns({"subtree": initial_subtree, "reach": lit(inf)})
        initial_hits = materialize(self._visit(initial_assignments, k, block_queries))

        search_radius = when(F.sum("copies") >= k, F.max("distance")).alias("reach")
        bounded_queries = routed_queries.join(
            initial_hits.groupBy("query_id").agg(search_radius), "query_id", "left"
        )
        remaining_assignments = (
            self._within_reach(bounded_queries.fillna(inf, "reach"))
            .join(root, "branch")
            .withColumn("subtree", explode(sequence(lit(0), col("subtrees") - 1)))
            .filter(
                (col("branch") != col("home")) | (col("subtree") != initial_subtree)
            )
        )
        hits = initial_hits.unionByName(
            self._visit(remaining_assignments, k, block_queries)
        )
        copy_number = explode(sequence(lit(1), least("copies", lit(k))))
        sort_keys = [desc("score"), "vec_id"]
        ranked = top_n_per_group(
            hits.withColumn("copy", copy_number), ["query_id"], sort_keys, k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _within_reach(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every ``branch`` whose covering ball overlaps its search radius."""
        routers = self.routers
        sphere_radius = self.sphere
        covering_radii = np.full(len(self.routers), np.nan)
        for row in self.root.collect():
            covering_radii[row.branch] = row.radius

        def find_candidate_branches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.Table.from_batches([batch]).to_batches(
                    _ROUTING_BATCH_SIZE
                ):
                    query_points = mtree.lift_to_sphere(
                        mtree.to_padded_matrix(chunk["vector"])
                    )
                    search_radii = chunk["reach"].to_numpy() + mtree.pruning_tolerance(
                        query_points, sphere_radius
                    )
                    in_range = (
                        mtree.pairwise_distances(query_points, routers) - covering_radii
                        <= search_radii[:, None]
                    )
                    query_indices, branch_ids = np.nonzero(in_range)
                    yield chunk.take(query_indices).append_column(
                        "branch", pa.array(branch_ids)
                    )

        schema = (
            "query_id long, vector array<long>, skip_id long, home long, reach double"
        )
        return queries.mapInArrow(find_candidate_branches, f"{schema}, branch long")

    def _visit(self, assignments: DataFrame, k: int, block_queries: int) -> DataFrame:
        """Search each subtree for its assigned queries, splitting them into blocks as needed."""
        sphere_radius = self.sphere
        subtree_keys = ["branch", "subtree"]
        block_counts = materialize(
            assignments.groupBy(subtree_keys).agg(
                F.ceil(count("*") / block_queries).alias("blocks")
            )
        )
        all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
        pages = self.entries.join(block_counts, subtree_keys).withColumn(
            "block", all_block_ids
        )
        query_block_id = pmod(F.hash("query_id"), "blocks")
        query_blocks = assignments.join(block_counts, subtree_keys).withColumn(
            "block", query_block_id
        )

        def search_subtree(entries: pa.Table, queries: pa.Table) -> pa.Table:
            return mtree.search(entries, queries, sphere_radius, k)[0]

        group_keys = [*subtree_keys, "block"]
        return (
            pages.groupBy(group_keys)
            .cogroup(query_blocks.groupBy(group_keys))
            .applyInArrow(search_subtree, _HIT_SCHEMA)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_vectors.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def _nearest_branch(routers: np.ndarray, sphere_radius: float) -> Column:
    """Return the ``branch`` and ``distance`` of the routing object nearest to the row's vector."""

    @arrow_udf("branch long, distance double")
    def nearest_branch_udf(vectors: pa.Array) -> pa.Array:
        branch_ids = np.zeros(len(vectors), np.int64)
        min_distances = np.zeros(len(vectors))
        for start in range(0, len(vectors) if len(routers) else 0, _ROUTING_BATCH_SIZE):
            chunk = slice(start, start + _ROUTING_BATCH_SIZE)
            distances = mtree.pairwise_distances(
                mtree.lift_to_sphere(
                    mtree.to_padded_matrix(vectors[chunk]), sphere_radius
                ),
                routers,
            )
            branch_ids[chunk], min_distances[chunk] = distances.argmin(
                axis=1
            ), distances.min(axis=1)
        return pa.StructArray.from_arrays(
            [branch_ids, min_distances], ["branch", "distance"]
        )

    return nearest_branch_udf("vector")
