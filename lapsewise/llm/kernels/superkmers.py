"""Split texts into super-k-mers, serialize them for a shuffle, and find duplicate windows.

A super-k-mer table has the ``_HEADER_DTYPE`` columns plus ``text``. Known duplicates of an earlier
document have an empty text, since only their position is still needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapsewise.llm.kernels.arrays import (
    counts_to_offsets,
    run_start_mask,
    from_blobs,
    run_bounds,
    splitmix64_mix,
    to_blobs,
    as_contiguous_array,
)
from lapsewise.llm.kernels.words import Words, is_whitespace

_HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("tag", "<i4"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("bytes", "<i4"),
    ]
)
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "packed": pa.int64(),
        "headers": pa.binary(),
        "content": pa.binary(),
    }
)
_COMPRESSION_THRESHOLD = 8


def compute_minimisers(
    words: Words, starts: np.ndarray, window: int, width: int
) -> np.ndarray:
    """Return the minimum ``width``-word n-gram hash of each window at ``starts``."""
    minima = words.run_hashes(width)
    covered = 1
    n_ngrams = window - width + 1
    while covered < n_ngrams:
        step = min(covered, n_ngrams - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima[starts]


def cut(
    docs: pa.RecordBatch, window: int, width: int, hot_keys: np.ndarray
) -> pa.Table:
    """Split documents into super-k-mers whose windows share a partition key, ``route``.

    A window's key is its minimiser, or its own hash if the minimiser is in the sorted ``hot_keys``.
    The key depends only on the window's words, so identical windows are always co-located.
    """
    words = Words.of(docs["text"])
    starts, doc_idx = words.windows(window)
    routes = compute_minimisers(words, starts, window, width)
    if len(hot_keys):
        is_hot = hot_keys.take(np.searchsorted(hot_keys, routes), mode="clip") == routes
        routes[is_hot] = words.run_hashes(window)[starts[is_hot]]
    bounds = run_bounds(doc_idx, routes)
    first = bounds[:-1]
    counts = np.diff(bounds) + window - 1
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx[first]),
            "tag": docs["tag"].take(doc_idx[first]),
            "start": (starts[first] - words.bounds[doc_idx[first]]).astype(np.int32),
            "words": counts.astype(np.int32),
            "text": words.runs(starts[first], counts),
            "route": routes[first],
        }
    )


def coalesce_tables(tables: Iterable[pa.Table], min_bytes: int) -> Iterator[pa.Table]:
    """Concatenate tables so that every output except the last has at least ``min_bytes``."""
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        size += table.nbytes
        if size >= min_bytes:
            yield pa.concat_tables(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def deduplicate_superkmers(kmers: pa.Table) -> pa.Table:
    """Clear the text of super-k-mers seen in an earlier document, and drop duplicate rows."""
    texts = as_contiguous_array(kmers["text"])
    codes = texts.dictionary_encode().indices.to_numpy()
    doc, tag, start = (kmers[name].to_numpy() for name in ("doc_id", "tag", "start"))
    deduped_texts = pc.if_else(doc > _min_doc_per_class(codes, doc), b"", texts)
    order = np.lexsort((start, tag, doc))
    unique_idx = order[run_start_mask(doc[order], tag[order], start[order])]
    return (
        kmers.drop_columns("text").append_column("text", deduped_texts).take(unique_idx)
    )


def pack_by_bucket(kmers: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Serialize super-k-mers into one block per bucket. Empty ones are bucketed by ``doc_id``.

    Each block has ``headers`` and ``content``. If the block is large enough to benefit, both are
    compressed and ``packed`` holds its super-k-mer count. Small blocks are built with vectorized
    operations, since a very large corpus produces many of them.
    """
    is_empty = pc.binary_length(kmers["text"]).to_numpy() == 0
    doc_hashes = splitmix64_mix(kmers["doc_id"].to_numpy().view(np.uint64))
    routes = np.where(is_empty, doc_hashes, kmers["route"])
    bucket = (routes % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    kmers, bucket = kmers.take(order), bucket[order]

    content, offsets = from_blobs(kmers["text"], np.uint8)
    headers = np.empty(len(kmers), _HEADER_DTYPE)
    for name in _HEADER_DTYPE.names:
        headers[name] = np.diff(offsets) if name == "bytes" else kmers[name].to_numpy()
    bounds = run_bounds(bucket)
    packed = np.where(np.diff(bounds) >= _COMPRESSION_THRESHOLD, np.diff(bounds), 0)
    columns = [
        bucket[bounds[:-1]],
        packed,
        to_blobs(headers, bounds),
        to_blobs(content, offsets[bounds]),
    ]
    uncompressed = pa.record_batch(columns, schema=_BLOCK_SCHEMA).filter(packed == 0)

    # Headers compress much better when transposed into byte planes than when stored row by row.
    planes = headers.view(np.uint8).reshape(-1, _HEADER_DTYPE.itemsize)
    codec = pa.Codec("zstd", 3)
    compressed = [
        {
            "bucket": bucket[low],
            "packed": high - low,
            "headers": codec.compress(planes[low:high].T.tobytes(), asbytes=True),
            "content": codec.compress(
                content[offsets[low] : offsets[high]], asbytes=True
            ),
        }
        for low, high in zip(bounds[:-1][packed > 0], bounds[1:][packed > 0])
    ]
    return pa.concat_batches(
        [uncompressed, pa.RecordBatch.from_pylist(compressed, _BLOCK_SCHEMA)]
    )


def unpack(parcels: pa.RecordBatch) -> pa.Table:
    """Deserialize blocks from ``pack_by_bucket`` into a super-k-mer table."""
    codec = pa.Codec("zstd")
    is_uncompressed = parcels["packed"].to_numpy() == 0
    header_chunks = [
        from_blobs(parcels["headers"].filter(is_uncompressed), _HEADER_DTYPE)[0]
    ]
    content_chunks = [
        from_blobs(parcels["content"].filter(is_uncompressed), np.uint8)[0]
    ]
    for row in parcels.filter(~is_uncompressed).to_pylist():
        planes = codec.decompress(
            row["headers"], row["packed"] * _HEADER_DTYPE.itemsize
        )
        row_major = (
            np.frombuffer(planes, np.uint8).reshape(_HEADER_DTYPE.itemsize, -1).T
        )
        header_chunks.append(np.frombuffer(row_major.tobytes(), _HEADER_DTYPE))
        content = codec.decompress(row["content"], header_chunks[-1]["bytes"].sum())
        content_chunks.append(np.frombuffer(content, np.uint8))
    headers = np.concatenate(header_chunks)
    columns = {name: headers[name].copy() for name in _HEADER_DTYPE.names}
    texts = to_blobs(
        np.concatenate(content_chunks), counts_to_offsets(columns.pop("bytes"))
    )
    return pa.table(columns | {"text": texts})


def split_known_duplicates(kmers: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
    """Return the merged spans of known duplicates (empty text) and the remaining super-k-mers."""
    is_empty = pc.binary_length(kmers["text"]).to_numpy() == 0
    doc, tag, start, words = (
        kmers[name].to_numpy()[is_empty] for name in _HEADER_DTYPE.names[:4]
    )
    return _merge_spans(doc, tag, start, start + words), kmers.filter(~is_empty)


def find_repeated_spans(kmers: pa.Table, window: int) -> pa.RecordBatch:
    """Return the spans covered by windows that also occur in an earlier document.

    Sorting by hash filters out unique windows. The remaining candidates are sorted by their bytes.
    """
    words = Words.of(kmers["text"])
    starts, kmer_idx = words.windows(window)
    hashes = words.run_hashes(window)[starts]
    order = np.argsort(hashes)
    counts = np.diff(run_bounds(hashes[order]))
    candidates = order[np.repeat(counts > 1, counts)]
    starts, kmer_idx = starts[candidates], kmer_idx[candidates]

    contents = words.runs(starts, np.full(len(starts), window))
    classes = pc.rank(contents, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    doc, tag, first = (
        kmers[name].to_numpy()[kmer_idx] for name in ("doc_id", "tag", "start")
    )
    first = (first + starts - words.bounds[kmer_idx]).astype(np.int32)
    is_dup = doc > _min_doc_per_class(classes, doc)
    return _merge_spans(doc[is_dup], tag[is_dup], first[is_dup], first[is_dup] + window)


def remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, list[dict]]:
    """Remove the spans' words and trailing whitespace. Return the text and the merged spans."""
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    is_space = is_whitespace(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = offsets.take(
        [span[key] for span in merged for key in ("start", "stop")], mode="clip"
    )
    bounds = [0, *bounds, len(text)]
    return (
        b"".join(text[low:high] for low, high in zip(bounds[::2], bounds[1::2])),
        merged,
    )


def _min_doc_per_class(classes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Return the minimum ``doc`` in each row's class. Class ids must be dense and start at 0."""
    min_doc = np.full(len(classes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc, classes, doc)
    return min_doc[classes]


def _merge_spans(
    doc: np.ndarray, tag: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans. Assumes that no span is nested inside another."""
    order = np.lexsort((start, tag, doc))
    doc = doc[order]
    tag = tag[order]
    start = start[order]
    stop = stop[order]
    is_first = run_start_mask(doc, tag)
    is_first[1:] |= start[1:] > stop[:-1]
    is_last = np.roll(is_first, -1)
    return pa.record_batch(
        {
            "doc_id": doc[is_first],
            "tag": tag[is_first],
            "start": start[is_first],
            "stop": stop[is_last],
        }
    )
