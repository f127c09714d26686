"""Detect and remove near-duplicate documents by Jaccard similarity of word shingles.

A document's shingle set is its distinct ``width``-word n-grams, with ASCII letters lowercased. A
shorter document has a single shingle containing all its words. A null text or one with no words has
an empty set and matches nothing. Two documents match when their Jaccard similarity is at least the
threshold. The join, in ``set_join``, is exact over 64-bit shingle hashes rather than probabilistic.

Identical sets are deduplicated before the join, so exact duplicates are never expanded into pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    size,
    stack,
    struct,
    when,
)

from lapsewise.llm import corpus
from lapsewise.llm.components import find_connected_components
from lapsewise.llm.set_join import choose_boundary, find_similar_sets
from lapsewise.llm.shingle_sets import profile_texts
from lapsewise.operators.skew import salted_join, get_shuffle_partitions
from lapsewise.runtime.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """A Jaccard similarity self-join. Only ``threshold`` and ``width`` affect the results.

    ``boundary`` is the size cutoff between small and large sets, chosen by estimated cost by
    default. A task holds about ``block_bytes`` of text, or twice ``tile_elements`` shingles, at
    once. Only ``doc_id`` and ``text`` are read. Texts are never truncated, identical rows are
    treated like any other duplicates, and empty input gives empty output.
    """

    threshold: float = 0.8
    width: int = 5
    boundary: int | None = None
    block_bytes: int = 4 * 2**20
    tile_elements: int = 2**17

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold is above 0 and at most 1, and a shingle has words"
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the set members and all similarity edges between distinct sets.

        Members have one row per input row: ``doc_id``, ``n_shingles`` and ``set_key``, which is
        null for an empty set. Edges are pairs of set keys with ``left < right``. Rows with the same
        key also match each other.
        """
        members, edges = self._join(docs, spanning=False)
        set_key = when(col("n_shingles") > 0, col("set_key")).alias("set_key")
        return members.select("doc_id", "n_shingles", set_key), materialize(edges)

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the match count ``n_links`` for each input row."""
        members, edges = self._join(docs, spanning=False)
        row_counts = members.groupBy("set_key").count()
        endpoints = stack(lit(2), "left", "right", "right", "left").alias(
            "owner", "set_key"
        )
        neighbour_counts = (
            edges.select(endpoints).join(row_counts, "set_key").select("owner", "count")
        )
        totals = (
            row_counts.union(neighbour_counts)
            .groupBy("set_key")
            .agg(F.sum("count").alias("reached"))
        )
        n_links = when(col("n_shingles") > 0, col("reached") - 1).otherwise(0)
        joined = salted_join(members, totals, ["set_key"], ["row_key"])
        return joined.select("doc_id", "n_shingles", n_links.alias("n_links"))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` per input row.

        ``component_id`` is the smallest id in the row's connected component. Rows with a null id
        are matched as usual, and a component with only null ids gets null.
        """
        members = self._rooted(docs)
        groups = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), count("*").alias("group_size")
        )
        joined = salted_join(members, groups, ["root"], ["row_key"])
        return joined.select("doc_id", "n_shingles", "component_id", "group_size")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, with all its columns.

        Null ids sort last, ties are broken by a digest of the text, and identical rows are kept
        once. Each document with no words forms its own group.
        """
        sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key")
        canonical_keys = (
            self._rooted(docs)
            .groupBy("root")
            .agg(F.min(sort_key)["row_key"].alias("row_key"))
        )
        return corpus.select_rows_by_key(docs, canonical_keys)

    def _rooted(self, docs: DataFrame) -> DataFrame:
        """Label each member with the ``root`` of its connected component."""
        members, edges = self._join(docs, spanning=True)
        roots = find_connected_components(edges).withColumnRenamed("node", "set_key")
        joined = salted_join(members, roots, ["set_key"], ["row_key"], "left")
        return materialize(
            joined.withColumn("root", coalesce("root", "set_key")).drop("set_key")
        )

    def _join(self, docs: DataFrame, spanning: bool) -> tuple[DataFrame, DataFrame]:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        metadata_cols = corpus.text_key().alias("text_key"), octet_length("text").alias(
            "bytes"
        )
        rows = materialize(docs.select(corpus.doc_id(), *metadata_cols))
        n_blocks = ceil((rows.agg(F.sum("bytes")).first()[0] or 0) / self.block_bytes)
        profiles = profile_texts(
            docs, self.width, threshold, max(n_blocks, get_shuffle_partitions(docs))
        )
        profiles = materialize(profiles, free_shuffles=True)
        row_key = corpus.row_key(col("text_key"))
        members = salted_join(rows, profiles, ["text_key"], ["doc_id"]).select(
            "doc_id",
            row_key.alias("row_key"),
            col("size").alias("n_shingles"),
            when(col("size") > 0, col("set_key")).otherwise(row_key).alias("set_key"),
        )
        candidates = profiles.filter(size("shared") > 0).drop("text_key")
        sets = materialize(candidates.dropDuplicates(["set_key"]))
        boundary = (
            choose_boundary(sets, threshold) if self.boundary is None else self.boundary
        )
        return members, find_similar_sets(
            sets, threshold, boundary, self.tile_elements, spanning
        )
