"""Per-task steps of the Jaccard join: counting and ranking shingles, and scanning inverted lists.

For counting, each shingle has a compact id: its bucket plus 32 bits of its hash. Shingles with
colliding ids are counted together, which can add false candidates but never drops a true one.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lapsewise.llm.kernels.arrays import (
    counts_to_offsets,
    iter_text_bytes,
    from_blobs,
    concat_ranges,
    run_bounds,
    to_blobs,
    as_contiguous_array,
)
from lapsewise.llm.kernels.words import Words, fold_case


def build_count_requests(
    block_id: int, texts: pa.Array, shingle_size: int, num_buckets: int
) -> pa.RecordBatch:
    """Build one request per bucket with the block's shingle ids and local document frequencies."""
    shingles, _ = Words.of(fold_case(texts)).shingle_sets(shingle_size)
    shingle_ids, counts = np.unique(
        _encode_shingle_ids(shingles, num_buckets), return_counts=True
    )
    offsets = run_bounds(shingle_ids >> 32)
    return pa.record_batch(
        {
            "bucket": shingle_ids[offsets[:-1]] >> 32,
            "block": np.full(len(offsets) - 1, block_id),
            "names": to_blobs(shingle_ids.astype(np.uint32), offsets),
            "counts": to_blobs(counts.astype(np.uint32), offsets),
        }
    )


def pool_questions(questions: pa.Table) -> pa.Table:
    """Merge the count requests that the blocks of one ``pool`` send to one bucket."""
    shingle_ids, _, totals = _aggregate_count_requests(questions)
    offsets = np.array([0, len(shingle_ids)])
    return pa.table(
        {
            "bucket": questions["bucket"][:1],
            "block": questions["pool"][:1],
            "names": to_blobs(shingle_ids.astype(np.uint32), offsets),
            "counts": to_blobs(
                np.minimum(totals, 2**32 - 1).astype(np.uint32), offsets
            ),
        }
    )


def answer_counts(questions: pa.Table, pooled: pa.Table | None) -> pa.Table:
    """Return each block's shingle ids in one bucket that occur in multiple texts, with counts.

    If ``questions`` covers only some blocks, ``pooled`` is the response to their merged request.
    """
    shingle_ids, codes, totals = _aggregate_count_requests(questions)
    if pooled is not None:
        totals = _lookup_doc_frequencies(
            shingle_ids,
            as_contiguous_array(pooled.to_struct_array()) if len(pooled) else None,
        )
    is_shared = totals[codes] > 1
    offsets = counts_to_offsets(is_shared)[from_blobs(questions["names"], np.uint32)[1]]
    codes = codes[is_shared]
    responses = {
        "names": to_blobs(shingle_ids[codes], offsets),
        "counts": to_blobs(totals[codes], offsets),
    }
    request_keys = {name: questions[name] for name in ("bucket", "block")}
    return pa.table(request_keys | responses).filter(np.diff(offsets) > 0)


def build_set_profiles(
    texts: pa.Array,
    responses: pa.StructArray,
    shingle_size: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.RecordBatch:
    """Return each text's key and set size, plus the join inputs for sets that could have a match."""
    shingles, set_offsets = Words.of(fold_case(texts)).shingle_sets(shingle_size)
    frequencies = _lookup_doc_frequencies(
        _encode_shingle_ids(shingles, num_buckets), responses
    )
    rows = []
    shared_shingles = [np.empty(0, np.uint64)]
    for text, start, stop in zip(
        iter_text_bytes(texts), set_offsets.tolist(), set_offsets[1:].tolist()
    ):
        doc_shingles = shingles[start:stop]
        doc_freqs = frequencies[start:stop]
        size = stop - start
        min_overlap = -(-size * threshold.numerator // threshold.denominator)
        num_shared = int(np.count_nonzero(doc_freqs > 1))
        text_key = _content_key(text)
        if size == 0 or num_shared < min_overlap:
            rows.append((text_key, text_key, size, 0, 0.0, 0.0))
            continue
        rarest_first = np.argsort(doc_freqs, kind="stable")[size - num_shared :]
        shared_shingles.append(doc_shingles[rarest_first])
        list_entries = float(
            doc_freqs[rarest_first[: num_shared - min_overlap + 1]].sum()
        )
        centrality = np.minimum(doc_freqs / np.median(doc_freqs), 1).sum() - size / 2
        rows.append(
            (
                text_key,
                _content_key(b"\xff" + doc_shingles.tobytes()),
                size,
                num_shared,
                list_entries,
                centrality,
            )
        )
    text_keys, set_keys, sizes, num_shared, list_entries, centrality = zip(*rows)
    shared_offsets = pa.array(counts_to_offsets(num_shared), pa.int32())
    return pa.record_batch(
        {
            "text_key": pa.array(text_keys),
            "set_key": pa.array(set_keys),
            "size": pa.array(sizes),
            "shared": pa.ListArray.from_arrays(
                shared_offsets, np.concatenate(shared_shingles).view(np.int64)
            ),
            "list_entries": pa.array(list_entries),
            "centrality": pa.array(centrality),
        }
    )


def scan_inverted_lists(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield edges between the tile's probe and indexed sets that meet the Jaccard threshold.

    Overlaps are counted using inverted lists. With ``spanning``, an edge is skipped if its
    endpoints are already connected. The sets are sorted first, so that a retried task skips the
    same edges.
    """
    tile = tile.sort_by("set_key")
    keys = as_contiguous_array(tile["set_key"])
    sizes = tile["size"].to_numpy()
    set_indices, codes, num_common, num_missing = _diff_from_common_elements(
        as_contiguous_array(tile["shared"])
    )
    offsets = counts_to_offsets(np.bincount(set_indices, minlength=len(tile)))

    is_indexed = tile["listed"].to_numpy()
    postings = set_indices[is_indexed[set_indices]][
        np.argsort(codes[is_indexed[set_indices]])
    ]
    list_lengths = np.bincount(
        codes[is_indexed[set_indices]], minlength=codes.max(initial=0) + 1
    )
    list_starts = counts_to_offsets(list_lengths)

    components = np.arange(len(tile))
    for probe in np.flatnonzero(tile["probing"].to_numpy()):
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        hit_counts = np.bincount(
            postings[
                concat_ranges(list_starts[probe_codes], list_lengths[probe_codes])
            ],
            minlength=len(tile),
        )
        overlap = (
            num_common - num_missing[probe] - num_missing + hit_counts
        ) * is_indexed
        overlap[probe] = 0
        union = sizes[probe] + sizes - overlap
        matches = np.flatnonzero(
            overlap * threshold.denominator >= union * threshold.numerator
        )
        if spanning and len(
            matches := matches[components[matches] != components[probe]]
        ):
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            matches = matches[first_indices]
            components[np.isin(components, matched_components)] = components[probe]
        if len(matches):
            left = keys.take(np.full(len(matches), probe))
            yield pa.record_batch({"left": left, "right": keys.take(matches)})


def _diff_from_common_elements(
    sets: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """Encode each set as its symmetric difference from the elements common to most sets.

    This keeps inverted lists short among near-duplicates. Returns the set indices and element codes
    of the differences, ordered by set, then the number of common elements and how many of them
    each set is missing.
    """
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_common = np.bincount(codes) > len(sets) / 2
    common_codes = np.flatnonzero(is_common)
    is_common_entry = is_common[codes]
    is_missing = np.ones((len(sets), len(common_codes)), bool)
    is_missing[
        set_indices[is_common_entry],
        counts_to_offsets(is_common)[codes[is_common_entry]],
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_indices = np.append(set_indices[~is_common_entry], missing_rows)
    codes = np.append(codes[~is_common_entry], common_codes[missing_cols])
    order = np.argsort(set_indices, kind="stable")
    return set_indices[order], codes[order], len(common_codes), is_missing.sum(axis=1)


def _encode_shingle_ids(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    bucket = (shingles >> 32) * np.uint64(num_buckets) >> 32
    return ((bucket << 32) | (shingles & 0xFFFFFFFF)).view(np.int64)


def _aggregate_count_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle ids, inverse indices and total counts of a bucket's requests."""
    short_hashes, codes = np.unique(
        from_blobs(questions["names"], np.uint32)[0], return_inverse=True
    )
    totals = np.bincount(codes, from_blobs(questions["counts"], np.uint32)[0]).astype(
        np.int64
    )
    return (
        short_hashes.astype(np.int64) | (questions["bucket"][0].as_py() << 32),
        codes,
        totals,
    )


def _lookup_doc_frequencies(
    shingle_ids: np.ndarray, responses: pa.StructArray | None
) -> np.ndarray:
    """Look up each shingle id's document frequency in ``responses``, defaulting to 1."""
    if responses is None:
        return np.ones(len(shingle_ids), np.int64)
    known_ids, _ = from_blobs(responses.field("names"), np.int64)
    counts, _ = from_blobs(responses.field("counts"), np.int64)
    order = np.argsort(known_ids)
    positions = order.take(np.searchsorted(known_ids[order], shingle_ids), mode="clip")
    return np.where(known_ids[positions] == shingle_ids, counts[positions], 1)


def _content_key(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]
