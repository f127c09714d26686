"""Skew-resistant running aggregates, ranks, joins and row replication.

A standard window shuffles every row of a key to one task. This module splits a key's rows into
consecutive blocks. Each block is scanned independently, and the carry-in from preceding blocks is
computed by a second window over one row per block.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from lapsewise.runtime.scratch import materialize, materialize_with_size_stats

BLOCK = "_block"

_RANDOM_BLOCK_BITS = 12
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TASK = 2_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition narrow rows by key, scaling the partition count with the estimated ``n_rows``.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    but the memory used by a sort or aggregation depends on the number of rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, n_rows // _ROWS_PER_TASK + 1), *keys)


def split_by_key_size(
    df: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into keys with at most ``limit`` rows and hot keys. Keys must not be null.

    The first result is safe for a standard window. The second is materialized because block-wise
    processing reads it several times. Spark broadcasts the list of hot keys only if its measured
    size is small.
    """
    hot_keys = materialize_with_size_stats(
        df.groupBy(key).count().filter(col("count") > limit).select(key)
    )
    return df.join(hot_keys, key, "left_anti"), materialize(
        df.join(hot_keys, key, "left_semi")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def salt(df: DataFrame, *salt_cols: Column | str) -> Column:
    """Hash columns that vary within a key into a salt that spreads its rows across all tasks."""
    return pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(df)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed rows to a lookup with few rows per key; ``how`` is inner or a left join type.

    ``df`` is salted by ``salt_cols``, and lookup rows are replicated only for the salts that occur:
    once for a rare key, once per task for a hot one. The key and salt columns of ``df`` are read
    twice.
    """
    salt_name = unique_column_name(df, "salt")
    salted = df.withColumn(salt_name, salt(df, *salt_cols))
    replicated_lookup = (
        salted.select(*keys, salt_name).distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, salt_name], how).drop(salt_name)


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], n_blocks: int | None = None
) -> DataFrame:
    """Range-partition rows into even blocks and add a ``BLOCK`` id that follows the sort order.

    Spark chooses the block count unless ``n_blocks`` is given. Range boundaries come from sampling,
    so the result is materialized to keep them stable.
    """
    partitioned = (
        df.repartitionByRange(n_blocks, *order_by)
        if n_blocks
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(BLOCK, spark_partition_id()))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    block: Column | None = None,
    totals: bool = False,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. Keys must not be null.

    Each column in ``sums`` and ``maxima`` gets ``NAME_before``, which on a key's first row is 0 and
    null respectively. With ``totals``, each column in ``sums`` also gets the key's ``NAME_total``.

    ``block`` must be non-decreasing in the sort order. Pass it when the values themselves bound the
    block size; otherwise blocks come from range partitioning, which costs an extra shuffle.
    """
    if block is None:
        with_blocks = assign_range_blocks(df, [*keys, *order_by])
    else:
        with_blocks = df.withColumn(BLOCK, block)
    agg_fns = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    block_window = Window.partitionBy(*keys).orderBy(BLOCK)
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in = (
        with_blocks.groupBy(*keys, BLOCK)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()])
        .select(
            *keys,
            BLOCK,
            *[
                agg_fn(name).over(preceding_blocks).alias(f"_in_{name}")
                for name, agg_fn in agg_fns.items()
            ],
            *[
                F.sum(name).over(all_blocks).alias(f"{name}_total")
                for name in sums
                if totals
            ],
        )
    )
    if not totals:
        # Most keys fit in one block and have no carry-in, which leaves very few rows to join.
        carry_in = carry_in.dropna("all", subset=[f"_in_{name}" for name in agg_fns])

    preceding_rows = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = {
        f"{name}_before": zeroifnull(f"_in_{name}")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in sums
    } | {
        f"{name}_before": greatest(f"_in_{name}", F.max(name).over(preceding_rows))
        for name in maxima
    }
    # An inner join would let Spark broadcast the input to carry_in, which is partitioned by key.
    joined = with_blocks.join(carry_in, [*keys, BLOCK], "left")
    return joined.withColumns(running_aggs).drop(
        BLOCK, *[f"_in_{name}" for name in agg_fns]
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its key, and the key's ``group_size``."""
    with_ones = df.withColumn("_row", lit(1))
    running_counts = with_running_aggregates(
        with_ones, keys, order_by, ["_row"], block=block, totals=True
    )
    return running_counts.select(
        *df.columns,
        (col("_row_before") + 1).alias("rank"),
        col("_row_total").alias("group_size"),
    )


def with_random_rank(
    df: DataFrame, keys: Sequence[str], random_bits: Column
) -> DataFrame:
    """Apply ``with_rank`` ordered by uniform random bits, whose high bits define even blocks."""
    block = shiftright("_bits", 64 - _RANDOM_BLOCK_BITS)
    return with_rank(df.withColumn("_bits", random_bits), keys, ["_bits"], block).drop(
        "_bits"
    )


def compute_sampling_cutoffs(
    df: DataFrame,
    random_bits: Column,
    stratum: Column,
    quotas: Sequence[tuple[int, int]],
) -> list[int | None]:
    """Return the max of the k smallest ``random_bits`` per (stratum, k) quota, or None if empty.

    Assumes uniformly random bits and few strata. Rows are bucketed into blocks by their high bits.
    Fully included blocks only need counting, so just the boundary block of each quota is sorted.
    The input is read twice.
    """
    block = shiftright(random_bits, 64 - _RANDOM_BLOCK_BITS)
    candidates = df.select(
        stratum.alias("stratum"), block.alias(BLOCK), random_bits.alias("bits")
    )
    block_sizes = sorted(candidates.groupBy("stratum", BLOCK).count().collect())

    boundary_blocks, cutoffs = [], []
    for stratum_id, quota in quotas:
        stratum_blocks = [row for row in block_sizes if row.stratum == stratum_id]
        offsets = list(accumulate((row["count"] for row in stratum_blocks), initial=0))
        boundary_index = min(bisect_left(offsets, quota), len(stratum_blocks)) - 1
        boundary_blocks.append(
            stratum_blocks[boundary_index][BLOCK] if boundary_index >= 0 else None
        )
        in_block = (col("stratum") == stratum_id) & (col(BLOCK) == boundary_blocks[-1])
        is_sampled = in_block & (col("rank") <= quota - offsets[boundary_index])
        cutoffs.append(F.max(when(is_sampled, col("bits"))))
    rank = F.row_number().over(Window.partitionBy("stratum", BLOCK).orderBy("bits"))
    ranked = candidates.filter(col(BLOCK).isin(boundary_blocks)).withColumn(
        "rank", rank
    )
    return list(ranked.agg(*cutoffs).first())


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies a limit of up to 1,000 in every task before the shuffle, reducing hot keys early.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def repeat_rows(df: DataFrame, count_col: str, number: str = "copy") -> DataFrame:
    """Replicate each row ``count_col`` times, with a 0-based copy index in the ``number`` column.

    Copies are generated in chunks. The first stays in the row's partition and only the rest are
    shuffled, so a row with a billion copies is not expanded by one task. The input is read twice.
    """
    count = col(count_col)
    chunk_start = col("_first")
    chunk_size = lit(_COPIES_PER_CHUNK)
    extra_starts = explode(sequence(chunk_size, count - 1, chunk_size))
    extra_chunks = df.filter(count > chunk_size).withColumn("_first", extra_starts)
    first_chunks = df.filter(count > 0).withColumn("_first", lit(0))
    chunks = first_chunks.unionByName(extra_chunks.repartition(*extra_chunks.columns))
    copy_indices = sequence(chunk_start, least(chunk_start + chunk_size, count) - 1)
    return chunks.withColumn(number, explode(copy_indices)).drop(count_col, "_first")
