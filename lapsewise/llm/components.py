"""Distributed connected components for graphs too large for a single machine.

Each iteration sets every node's parent to its smallest neighbour and rewires edges to the parents,
which also halves the path to the root (Liu and Tarjan 2019). Near-duplicate clusters converge in
one or two iterations, and a chain of n nodes in O(log n).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from lapsewise.operators.skew import salt
from lapsewise.runtime.scratch import materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a ``left``/``right`` edge list to ``root``, its component's minimum.

    Root nodes are omitted from the output. Edges are undirected and may be duplicated; those with
    a null endpoint are ignored.
    """
    edges_df = _stored(pairs_df, col("left"), col("right"))
    while not _is_star_forest(edges_df):
        edges_df = _hook_and_jump(edges_df)
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _stored(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return materialize(df.filter(src != dst).select(*endpoints).distinct())


def _edge_endpoints() -> Column:
    """Unpivot an edge into two ``node`` rows, with the smaller neighbour, if any, as ``lesser``."""
    return stack(lit(2), "high", "low", "low", lit(None)).alias("node", "lesser")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        edges_df.select(_edge_endpoints())
        .groupBy("node")
        .agg(count("lesser").alias("down"), count("*").alias("all"))
    )
    return degrees_df.filter((col("down") > 0) & (col("all") > 1)).count() == 0


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    """Run one iteration, salting the edges to spread high-degree nodes across tasks."""
    salted_df = edges_df.withColumn("salt", salt(edges_df, "high", "low"))
    parent = coalesce(F.min("lesser").over(Window.partitionBy("node")), "node")
    parents_df = (
        salted_df.select("salt", _edge_endpoints())
        .groupBy("node", "salt")
        .agg(F.min("lesser").alias("lesser"))
        .select("node", "salt", parent.alias("hook"))
    )
    for endpoint in ("high", "low"):
        salted_df = salted_df.join(
            parents_df.toDF(endpoint, "salt", f"{endpoint}_hook"), [endpoint, "salt"]
        )
    is_parent_edge = col("low") == col("high_hook")
    new_src = when(is_parent_edge, col("high")).otherwise(col("high_hook"))
    return _stored(salted_df, new_src, col("low_hook"))
