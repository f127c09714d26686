"""Hilbert curve sharding, so that a filter on any of several columns skips most shards.

Each dimension is quantised into equal-frequency cells. Cells that are adjacent on the curve are
close in every dimension; rows are sorted by curve index and split into contiguous ranges. Ranks
come from block-wise running totals, so no task processes an entire shard or an entire skewed cell.

The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    count,
    expr,
    floor,
    get,
    getbit,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lapsewise.llm import corpus
from lapsewise.operators.skew import with_running_aggregates
from lapsewise.runtime.concurrency import run_concurrently

_MAX_DIMENSIONS = 5
_MAX_BITS = 12
_MAX_SHARDS = 2**20


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add zero-based ``curve_index``, ``shard`` and ``slot`` (position in the shard) columns.

    Existing columns with these names are replaced. Shard row counts differ by at most one. Given an
    integer ``weight``, such as a size in bytes, shards are balanced by total weight instead, each
    to within one row's weight; null and negative weights count as 0.

    A dimension can be any sortable column and has ``2 ** bits`` cells, the first reserved for null.
    Within a cell, rows are ordered by ``doc_id`` (nulls first) and then by a content hash.
    Duplicate rows each get their own slot. With fewer rows than shards, some shards stay empty.
    Empty input gives empty output, and texts of any length pass through unchanged.
    """
    if not (1 <= len(dimensions) <= _MAX_DIMENSIONS and 1 <= bits <= _MAX_BITS):
        raise ValueError(
            f"give 1 to {_MAX_DIMENSIONS} dimensions of 1 to {_MAX_BITS} bits"
        )
    if not 1 <= shards <= _MAX_SHARDS:
        raise ValueError(f"give 1 to {_MAX_SHARDS} shards")
    quantisers = [partial(_quantile_cell, docs, name, bits) for name in dimensions]
    cells = run_concurrently(docs.sparkSession, quantisers)
    quantised = docs.select(
        struct(*map(corpus.column, docs.columns)).alias("doc"),
        array(*cells).alias("cells"),
        corpus.doc_id(),
        greatest(lit(1) if weight is None else weight, lit(0))
        .cast("long")
        .alias("weight"),
        lit(1).alias("row"),
    )
    sort_keys = {
        "curve_index": hilbert_index(
            [col("cells")[axis] for axis in range(len(cells))], bits
        ),
        "doc_id": col("doc_id"),
        "content": xxhash64(col("doc").cast("string")),
        # Duplicates are interchangeable, so this tie-breaker can spread them across many tasks.
        "origin": spark_partition_id(),
    }
    keyed = quantised.withColumns(sort_keys).drop("cells")
    sharded = _split_by_weight(
        with_running_aggregates(
            keyed, [], list(sort_keys), ["weight", "row"], totals=True
        ),
        shards,
    )
    added_cols = ["curve_index", "shard", "slot"]
    input_cols = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return sharded.select(*input_cols, *added_cols)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the point with these coordinates, each below ``2 ** bits``.

    Starting from the most significant bit, the coordinates' bits select a corner of the current
    cube. A state table gives that corner's position along the curve within the cube and the curve's
    orientation in the corresponding subcube.
    """
    n_corners = 2 ** len(cells)
    state_table = expr(
        f"array({', '.join(map(str, _build_hilbert_state_table(len(cells))))})"
    )

    def apply_transition(acc: Column, bit: Column) -> Column:
        corner = sum(
            getbit(cell, bit).cast("int") * 2**axis for axis, cell in enumerate(cells)
        )
        transition = get(state_table, acc["state"] + corner)
        position = transition % n_corners
        index = acc["index"] * n_corners + position
        return struct((transition - position).alias("state"), index.alias("index"))

    initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, apply_transition)[
        "index"
    ]


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> DataFrame:
    """Write each shard to a new directory in curve order and return statistics for data skipping.

    The result has one row per ``shard`` with ``n_rows`` and, for each dimension, ``NAME_min`` and
    ``NAME_max``.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    stored = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    min_max_cols = [
        agg_func(corpus.column(name)).alias(f"{name}_{suffix}")
        for name in dimensions
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return stored.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_cols)


def _split_by_weight(ranked: DataFrame, shards: int) -> DataFrame:
    """Assign shards by the cumulative weight of preceding rows, and number each shard's rows."""
    scaled_weight = col("weight_before").cast("decimal(20)") * shards
    shard_index = call_function("div", scaled_weight, greatest("weight_total", lit(1)))
    assigned = ranked.withColumn(
        "shard", least(shard_index, lit(shards - 1)).cast("int")
    )
    shard_offsets = assigned.groupBy("shard").agg(F.min("row_before").alias("first"))
    slot = col("row_before") - col("first")
    return assigned.join(broadcast(shard_offsets), "shard").withColumn("slot", slot)


def _quantile_cell(docs: DataFrame, name: str, bits: int) -> Column:
    """Map a column to quantile cells by exact rank. Only each cell's lower bound is collected."""
    value = corpus.column(name)
    counts = docs.filter(value.isNotNull()).groupBy(value.alias("value")).count()
    ranked = with_running_aggregates(counts, [], ["value"], ["count"], totals=True)
    mid_quantile = (col("count_before") + col("count") / 2) / col("count_total")
    cell = (1 + floor(mid_quantile * (2**bits - 1))).alias("cell")
    boundaries = sorted(
        ranked.groupBy(cell).agg(F.min("value").alias("least")).collect()
    )
    if not boundaries:
        return lit(0)
    lower_bounds = lit([boundary.least for boundary in boundaries])

    def binary_search_step(index: Column, stride: Column) -> Column:
        return when(
            get(lower_bounds, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    strides = lit([2**power for power in reversed(range(bits))])
    index = aggregate(strides, lit(0), binary_search_step)
    return get(lit([0, *[boundary.cell for boundary in boundaries]]), index)


def _build_hilbert_state_table(n_dimensions: int) -> list[int]:
    """Build the Hilbert curve's state transition table, following Hamilton (2006).

    A state encodes the curve's entry corner and exit axis in a cube. State ids are multiples of the
    number of corners. The value at ``state + corner`` is the next state plus the corner's position
    along the curve.
    """
    n_corners = 2**n_dimensions

    def gray_code(number: int) -> int:
        return number ^ (number >> 1)

    def rotate_left(corner: int, axis: int) -> int:
        shifted = corner << (axis + 1)
        return (shifted | shifted >> n_dimensions) % n_corners

    table = [0] * (n_corners * n_dimensions * n_corners)
    for state in range(n_corners * n_dimensions):
        entry, axis = divmod(state, n_dimensions)
        for position in range(n_corners):
            subcube_entry = gray_code((position - 1) & ~1) if position else 0
            odd_position = (position - 1) | 1
            subcube_axis = (
                (odd_position ^ (odd_position + 1)).bit_length() - 1 if position else 0
            )
            next_state = (entry ^ rotate_left(subcube_entry, axis)) * n_dimensions
            next_state += (axis + subcube_axis + 1) % n_dimensions
            corner = rotate_left(gray_code(position), axis) ^ entry
            table[state * n_corners + corner] = next_state * n_corners + position
    return table
