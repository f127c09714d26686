"""An exact, size-aware Jaccard set similarity self-join (based on Deng, Tao and Li 2018).

Candidates come from prefix filtering: similar sets share one of their rarest elements, or two if
the prefix is extended by one. Large sets are indexed by each element of the prefix. Small sets are
indexed by pairs of prefix elements, which gives more keys but much shorter posting lists. The size
boundary between the two is chosen to minimise the estimated cost.

Posting lists are never expanded into all pairs. The most central set in each list is its pivot, and
a set is compared with each of its pivots once, however many lists they share. Each pivot's
candidates are partitioned into tiles of bounded size, within which inverted lists are scanned to
count exact overlaps.

Input rows have ``set_key``, ``size``, ``shared``, ``list_entries`` and ``centrality`` columns, as
described in ``shingle_sets.profile_texts``.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    call_function,
    ceil,
    col,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewise.llm.kernels import shingles
from lapsewise.operators.skew import salted_join
from lapsewise.runtime.scratch import materialize

# Shuffling one key costs about as much as scanning this many posting list entries in memory.
_KEY_COST = 1000
_SIZE_CLASS_GROWTH = 1.1


def choose_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the minimum size at which a set counts as large, minimising the estimated cost."""
    prefix_len = _prefix_length(threshold).cast("double")
    size_classes = (
        sets.groupBy(floor(log(_SIZE_CLASS_GROWTH, "size")))
        .agg(
            F.max("size").alias("largest"),
            F.sum(_KEY_COST * prefix_len * (prefix_len + 1) / 2).alias("as_small"),
            F.sum(_KEY_COST * prefix_len + col("list_entries")).alias("as_large"),
        )
        .collect()
    )
    size_classes.sort(key=lambda row: row.largest)
    cost_deltas = accumulate(
        (row.as_small - row.as_large for row in size_classes), initial=0
    )
    return min(zip(cost_deltas, [0, *[row.largest + 1 for row in size_classes]]))[1]


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    boundary: int,
    tile_elements: int,
    spanning: bool,
) -> DataFrame:
    """Return pairs of set keys (``left`` < ``right``) with similarity of at least ``threshold``.

    With ``spanning``, return only enough pairs to preserve the connected components. Sets similar
    to their pivot are then not compared with each other, so duplicates of a text take linear time.
    """
    candidates = _compare_with_pivot(
        _find_pivot_candidates(sets, threshold, boundary), sets, threshold
    )
    pivot_pairs = (
        candidates.filter("similar").select("pivot", "set_key").toDF("left", "right")
    )
    members = candidates.withColumn("settled", col("similar") & lit(spanning))

    def scan_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from shingles.scan_inverted_lists(
            pa.Table.from_batches(batches), threshold, spanning
        )

    member_pairs = (
        _assign_tiles(members, tile_elements)
        .join(sets.select("set_key", "size", "shared"), "set_key")
        .withColumn("tile", explode("tiles"))
        .select("pivot", "tile.*", "set_key", "size", "shared")
        .groupBy("pivot", "row", "column")
        .applyInArrow(scan_tile, "left binary, right binary")
    )
    ordered_keys = least("left", "right").alias("left"), greatest(
        "left", "right"
    ).alias("right")
    return pivot_pairs.unionByName(member_pairs).select(*ordered_keys).distinct()


def _ceil_fraction(fraction: Fraction, count: Column) -> Column:
    """Compute ``ceil(fraction * count)`` exactly, using integer arithmetic."""
    scaled = count * fraction.numerator + fraction.denominator - 1
    return call_function("div", scaled, lit(fraction.denominator))


def _prefix_length(threshold: Fraction) -> Column:
    """Return how many of a set's rarest shared elements guarantee overlap with any similar set."""
    return (F.size("shared") - _ceil_fraction(threshold, col("size")) + 1).cast("int")


def _build_postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Build the inverted index, with one row per set and posting list key.

    ``reach`` is an upper bound on the overlap with another set, assuming the list's elements are
    the rarest they share. A list is only needed if at least one of its sets probes it (``seeks``):
    small sets are added to single-element lists only so that large sets can find them.
    """
    shared = col("shared")
    size = col("size")
    prefix_len = _prefix_length(threshold)
    # Pair keys cannot be used for a set that may match on a single shared element.
    too_small_for_pairs = _ceil_fraction(threshold, size) < 2
    use_pairs = (size < boundary) & ~too_small_for_pairs
    can_match_large = size * threshold.denominator >= boundary * threshold.numerator
    can_match_too_small = _ceil_fraction(threshold, _ceil_fraction(threshold, size)) < 2

    def make_posting(key: Column, max_overlap: Column, is_probe: Column) -> Column:
        return struct(
            key.alias("list"), max_overlap.alias("reach"), is_probe.alias("seeks")
        )

    single_postings = transform(
        F.slice(shared, 1, prefix_len),
        lambda element, i: make_posting(element, F.size(shared) - i, ~use_pairs),
    )
    pair_postings = transform(
        F.slice(shared, 2, prefix_len),
        lambda second, i: transform(
            F.slice(shared, 1, i + 1),
            lambda first: make_posting(
                xxhash64(first, second), F.size(shared) - i, lit(True)
            ),
        ),
    )
    required_singles = when(
        ~use_pairs | can_match_large | can_match_too_small, single_postings
    )
    postings = array_compact(
        array(required_singles, when(use_pairs, flatten(pair_postings)))
    )
    return sets.select("set_key", "size", "centrality", inline(flatten(postings)))


def _find_pivot_candidates(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Pair each set with the pivot of every posting list that could contain a similar set.

    A posting is pruned if its maximum overlap is too low to match even the list's smallest set.
    """
    postings = _build_postings(sets, threshold, boundary)
    list_stats = (
        postings.groupBy("list")
        .agg(
            F.max(struct("centrality", "set_key"))["set_key"].alias("pivot"),
            F.min("size").alias("smallest"),
            (F.max("seeks") & (F.count("*") > 1)).alias("matters"),
        )
        .filter("matters")
    )
    min_overlap = _ceil_fraction(
        threshold / (1 + threshold), col("size") + col("smallest")
    )
    eligible = salted_join(postings, list_stats, ["list"], ["set_key"]).filter(
        col("reach") >= min_overlap
    )
    candidates = eligible.filter(col("set_key") != col("pivot")).select(
        "pivot", "set_key"
    )
    return materialize(candidates.distinct())


def _compare_with_pivot(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag whether each candidate is ``similar`` to its pivot.

    ``elements`` holds the length of the candidate's ``shared`` array.
    """
    contents = sets.select("set_key", "size", "shared")
    pivots = contents.toDF("pivot", "pivot_size", "pivot_shared")
    pairs = salted_join(candidates, pivots, ["pivot"], ["set_key"]).join(
        contents, "set_key"
    )
    min_overlap = _ceil_fraction(
        threshold / (1 + threshold), col("size") + col("pivot_size")
    )
    is_similar = F.size(array_intersect("shared", "pivot_shared")) >= min_overlap
    element_count = F.size("shared").alias("elements")
    return materialize(
        pairs.select("pivot", "set_key", element_count, is_similar.alias("similar"))
    )


def _assign_tiles(members: DataFrame, tile_elements: int) -> DataFrame:
    """Assign each member to comparison ``tiles`` within its pivot group.

    Members are hash-partitioned into buckets, with pending buckets numbered before ``settled`` ones
    (those already connected through the pivot). In each tile, the pending bucket ``row`` probes the
    inverted lists of bucket ``column``, where ``column >= row``.
    """

    def count_buckets(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("elements")).otherwise(0)) / tile_elements
        )

    is_settled = col("settled")
    bucket_counts = (
        members.groupBy("pivot")
        .agg(count_buckets(~is_settled), count_buckets(is_settled), F.count("*"))
        .toDF("pivot", "open", "closed", "n")
        .filter((col("open") > 0) & (col("n") > 1))
    )
    n_pending = col("open")
    n_settled = col("closed")
    key_hash = F.hash("set_key")
    bucket = when(is_settled, n_pending + pmod(key_hash, n_settled)).otherwise(
        pmod(key_hash, n_pending)
    )
    other_buckets = sequence(
        lit(0), when(is_settled, n_pending).otherwise(n_pending + n_settled) - 1
    )
    tiles = transform(
        other_buckets,
        lambda other_bucket: struct(
            least(bucket, other_bucket).alias("row"),
            greatest(bucket, other_bucket).alias("column"),
            (bucket <= other_bucket).alias("probing"),
            (bucket >= other_bucket).alias("listed"),
        ),
    )
    members_with_counts = salted_join(members, bucket_counts, ["pivot"], ["set_key"])
    return members_with_counts.select("pivot", "set_key", tiles.alias("tiles"))
