"""Product co-occurrence in baskets: hash-partition pairs into buckets, then count per bucket.

A block holds the pairs from one chunk of baskets for one bucket, so Spark shuffles one row per
block instead of one per pair. Pairs are encoded as runs: a product, a run length, and that many
companions. All occurrences of a pair go to the same bucket.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PAIR_BLOCK_SCHEMA = "bucket int, n_runs bigint, n_pairs bigint, runs binary"
COUNT_SCHEMA = "product_id bigint, companion_id bigint, n bigint"


def build_pair_blocks(
    batches: Iterable[pa.RecordBatch],
    n_buckets: int,
    top_products: Sequence[int],
    max_pairs: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of ordered pairs from each ``basket``, whose first ``n_marked`` are marked.

    Pairs are bucketed by product, but those of ``top_products`` and marked products are salted
    across all buckets to avoid skew. Pairs of two marked products use ``n_buckets`` extra buckets.
    """
    for products, sizes, n_marked in _iter_basket_chunks(batches, max_pairs):
        basket_starts = np.repeat(_start_offsets(sizes), sizes)
        n_companions = np.repeat(sizes - 1, sizes)
        is_marked = np.arange(len(products)) - basket_starts < np.repeat(
            n_marked, sizes
        )
        hashes = (
            products.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ) >> np.uint64(32)
        base_buckets = hashes.astype(np.int64) % n_buckets

        is_salted = is_marked | np.isin(products, top_products)
        unsalted_idx = np.flatnonzero(~is_salted)
        salted_idx = np.flatnonzero(is_salted)
        salted_left = np.repeat(salted_idx, n_companions[salted_idx])
        salted_starts = _concat_ranges(
            basket_starts[salted_idx], n_companions[salted_idx]
        )
        salted_right = salted_starts + (salted_starts >= salted_left)
        salted_buckets = (
            base_buckets[salted_left] + base_buckets[salted_right]
        ) % n_buckets
        salted_buckets += n_buckets * (is_marked[salted_left] & is_marked[salted_right])

        bucket_ids = np.append(base_buckets[unsalted_idx], salted_buckets)
        sort_idx = np.argsort(
            bucket_ids.astype(np.min_scalar_type(2 * n_buckets)), kind="stable"
        )
        bucket_ids = bucket_ids[sort_idx]
        left = np.append(unsalted_idx, salted_left)[sort_idx]
        run_lengths = np.append(n_companions[unsalted_idx], np.ones_like(salted_left))[
            sort_idx
        ]
        right = _concat_ranges(
            np.append(basket_starts[unsalted_idx], salted_starts)[sort_idx], run_lengths
        )
        right += right >= np.repeat(left, run_lengths)

        starts, n_runs = _find_runs(bucket_ids)
        n_pairs = np.add.reduceat(run_lengths, starts)
        block_parts = zip(
            np.split(products[left], starts[1:]),
            np.split(run_lengths, starts[1:]),
            np.split(products[right], _start_offsets(n_pairs)[1:]),
        )
        runs = pa.array(
            [_pack(np.concatenate(parts)) for parts in block_parts], pa.binary()
        )
        columns = [bucket_ids[starts].astype(np.int32), n_runs, n_pairs, runs]
        yield pa.record_batch(columns, ["bucket", "n_runs", "n_pairs", "runs"])


def count_pairs(blocks: pa.Table, limit: int | None) -> pa.Table:
    """Count the occurrences of each pair in one bucket's blocks.

    If ``limit`` is set, keep only that many top companions per product, breaking ties by lowest id.
    """
    block_parts = []
    for block in blocks.to_pylist():
        n_runs = block["n_runs"]
        values = _unpack(block["runs"], 2 * n_runs + block["n_pairs"])
        block_parts.append(
            (values[:n_runs], values[n_runs : 2 * n_runs], values[2 * n_runs :])
        )
    products, run_lengths, companions = map(np.concatenate, zip(*block_parts))
    products, left = np.unique(products, return_inverse=True)

    # Pack each pair into one integer sort key. Use dense ranks if companion ids would overflow it.
    bits = 63 - len(products).bit_length()
    min_id = int(companions.min())
    ids = None
    if int(companions.max()) - min_id >= 1 << bits:
        (ids, companions), min_id = np.unique(companions, return_inverse=True), 0
    keys = np.repeat(left << bits, run_lengths)
    companions -= min_id
    keys += companions
    keys.sort()
    starts, counts = _find_runs(keys)
    keys = keys[starts]
    if limit is not None:
        left = keys >> bits
        ranked_idx = np.argsort(left * (counts.max() + 1) - counts, kind="stable")
        starts, n_companions = _find_runs(left)
        top_idx = ranked_idx[
            _concat_ranges(starts, np.minimum(n_companions, max(limit, 0)))
        ]
        keys, counts = keys[top_idx], counts[top_idx]
    right = keys & ((1 << bits) - 1)
    companions = right + min_id if ids is None else ids[right]
    return pa.table(
        {"product_id": products[keys >> bits], "companion_id": companions, "n": counts}
    )


def _iter_basket_chunks(
    batches: Iterable[pa.RecordBatch], max_pairs: int
) -> Iterator[list[np.ndarray]]:
    """Yield products, basket sizes and ``n_marked`` in chunks of about ``max_pairs`` pairs."""
    buffer, remaining_pairs = [], max_pairs
    for batch in batches:
        while len(batch):
            sizes = batch["basket"].value_lengths().to_numpy().astype(np.int64)
            cumulative_pairs = np.cumsum(sizes * (sizes - 1))
            n_baskets = min(
                int(np.searchsorted(cumulative_pairs, remaining_pairs)) + 1, len(batch)
            )
            head = batch.slice(0, n_baskets)
            batch = batch.slice(n_baskets)
            products = head["basket"].flatten().to_numpy()
            buffer.append((products, sizes[:n_baskets], head["n_marked"].to_numpy()))
            remaining_pairs -= cumulative_pairs[n_baskets - 1]
            if remaining_pairs <= 0:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, remaining_pairs = [], max_pairs
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    values = np.repeat(starts - _start_offsets(lengths), lengths)
    values += np.arange(len(values))
    return values


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return starts, np.diff(starts, append=len(values))


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress int64 values; grouping the unused high bytes aids compression."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.ravel(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.uint8).reshape(
        8, -1
    )
    return np.stack(list(planes), axis=1).view(np.int64).ravel()
