"""Remove passages duplicated from earlier documents, using super-k-mer partitioning.

Shuffling every window of words would multiply the corpus size by the window length. As in genomic
k-mer counting (Li et al. 2013, Deorowicz et al. 2015), windows are partitioned by minimiser, the
smallest of their short word n-grams. Adjacent windows usually share a minimiser and are shuffled
together as one string, a super-k-mer. Identical windows reach the same bucket, where they are
sorted and compared byte for byte: hashes are used only for partitioning, never to test equality.

Two measures limit bucket skew: super-k-mers are deduplicated map-side, and windows with a
heavy-hitter minimiser are partitioned by their full content instead.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    struct,
)

from lapsewise.functions.draws import DEFAULT_SEED, random_fraction
from lapsewise.llm import corpus
from lapsewise.llm.kernels import superkmers
from lapsewise.llm.kernels.arrays import iter_text_bytes, split_batch
from lapsewise.llm.kernels.words import Words
from lapsewise.operators.skew import get_shuffle_partitions, unique_column_name
from lapsewise.runtime.scratch import materialize

_MINIMISER_WORDS = 3
_SLICE_BYTES = 2**20
_MAX_HEAVY_MINIMISERS = 2**20
_SAMPLES_PER_HEAVY_MINIMISER = 32
_MIN_BYTES_PER_SAMPLE = 16
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input word for word, ignoring whitespace differences.
    Every row is returned with the matches removed from ``text`` and its other columns unchanged.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word positions from
    ``start`` up to ``stop``), replacing any existing columns with these names.

    A null text stays null and has no words. Repeats within a document, or between rows with the
    same id, are kept. A row with a null id is unchanged and causes no removals from other rows.
    ``bucket_bytes`` controls how much text a task sorts at once and does not affect the result.
    Texts of any length are processed in full, and empty input gives empty output.
    """
    tag_col, spans_col, cleaned_col = (
        unique_column_name(docs, prefix) for prefix in ("tag", "spans", "cleaned")
    )
    spans_by_doc = materialize(
        repeated_spans(docs, window, bucket_bytes)
        .groupBy("doc_id", col("tag").alias(tag_col))
        .agg(collect_set(struct("start", "stop")).alias(spans_col)),
        free_shuffles=True,
    )
    docs_with_spans = docs.withColumn(tag_col, _text_hash()).join(
        spans_by_doc, ["doc_id", tag_col], "left"
    )
    cleaned_docs = docs_with_spans.select(
        *map(corpus.column, docs.columns),
        _remove_spans(col("text"), col(spans_col)).alias(cleaned_col),
    )
    removed_spans = col(cleaned_col)["spans"]
    output_cols = {
        "text": coalesce(col(cleaned_col)["text"].cast("string"), "text"),
        "n_words": col(cleaned_col)["n_words"],
        "n_removed": aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ),
        "removed_spans": removed_spans,
    }
    return cleaned_docs.withColumns(output_cols).drop(cleaned_col)


def repeated_spans(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the word spans, possibly overlapping, that also occur in a document with a smaller id.

    The columns are ``doc_id``, ``start``, ``stop`` and ``tag``, a hash that distinguishes texts
    with the same id.
    """
    if window < 1:
        raise ValueError("a window has one word at least")
    width = min(_MINIMISER_WORDS, window)
    texts = docs.dropna(subset=["doc_id", "text"]).select(
        corpus.doc_id(), _text_hash(), "text"
    )
    # An n-gram remains the minimiser for about half of the windows that could contain it.
    expansion_factor = 1 + (window - 1) / ((window - width + 2) / 2)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        ceil(expansion_factor * total_bytes / bucket_bytes),
        get_shuffle_partitions(docs),
    )
    heavy_bytes = total_bytes / min(4 * n_buckets, _MAX_HEAVY_MINIMISERS)
    heavy_minimisers = find_heavy_minimisers(texts, window, width, heavy_bytes)
    slice_bytes = min(_SLICE_BYTES, bucket_bytes)

    def partition_superkmers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in split_batch(batch, slice_bytes)
        )
        kmers = (
            superkmers.cut(chunk, window, width, heavy_minimisers) for chunk in chunks
        )
        for table in superkmers.coalesce_tables(kmers, 4 * bucket_bytes):
            yield superkmers.pack_by_bucket(
                superkmers.deduplicate_superkmers(table), n_buckets
            )

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for table in superkmers.coalesce_tables(
            map(superkmers.unpack, batches), 2 * bucket_bytes
        ):
            deduplicated = superkmers.deduplicate_superkmers(
                pa.concat_tables([*buffered, table])
            )
            known_duplicates, remaining = superkmers.split_known_duplicates(
                deduplicated
            )
            buffered = [remaining]
            yield known_duplicates
        yield superkmers.find_repeated_spans(buffered[0], window)

    # A task's shuffle output depends on how rows are batched, so retries need a deterministic order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "tag")
    packed_kmers = sorted_texts.mapInArrow(
        partition_superkmers, "bucket long, packed long, headers binary, content binary"
    )
    span_schema = "doc_id long, tag int, start int, stop int"
    return packed_kmers.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, span_schema
    )


def find_heavy_minimisers(
    texts: DataFrame, window: int, width: int, heavy_bytes: float
) -> np.ndarray:
    """Return the sorted minimisers whose windows account for about ``heavy_bytes`` of text or more.

    Like Spark's range partitioner, this samples the data, here at random windows throughout. The
    list is only used to balance the buckets, so sampling error cannot affect correctness.
    """
    slice_bytes = _SLICE_BYTES

    def sample_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, slice_bytes)
        ):
            words = Words.of(chunk["text"])
            window_counts = words.counts - window + 1
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["probes"].to_numpy() * (window_counts > 0)
            )
            starts = words.bounds[row_indices] + rng.integers(
                window_counts[row_indices]
            )
            minimisers = superkmers.compute_minimisers(words, starts, window, width)
            yield pa.record_batch({"minimiser": minimisers.view(np.int64)})

    expected_samples = octet_length("text") / max(
        heavy_bytes / _SAMPLES_PER_HEAVY_MINIMISER, _MIN_BYTES_PER_SAMPLE
    )
    n_samples = floor(
        expected_samples + random_fraction(DEFAULT_SEED, "probes", "doc_id", "text")
    )
    heavy_minimisers = (
        texts.select("text", n_samples.alias("probes"))
        .filter(col("probes") > 0)
        .mapInArrow(sample_minimisers, "minimiser long")
        .groupBy("minimiser")
        .count()
        .filter(col("count") >= _SAMPLES_PER_HEAVY_MINIMISER)
        .limit(_MAX_HEAVY_MINIMISERS)
    )
    return np.sort(heavy_minimisers.toArrow()["minimiser"].to_numpy().view(np.uint64))


def _text_hash() -> Column:
    return F.hash("text").alias("tag")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the cleaned text (null if no spans), original word count and merged spans."""

    @arrow_udf(f"text binary, n_words long, spans {_SPANS_TYPE}")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts = []
        word_counts = []
        merged_spans = []
        for content, doc_spans in zip(iter_text_bytes(texts), span_lists):
            cleaned_text, removed_spans = None, []
            if doc_spans.is_valid:
                cleaned_text, removed_spans = superkmers.remove_spans(
                    content, doc_spans.as_py()
                )
            cleaned_texts.append(cleaned_text)
            word_counts.append(len(content.split()))
            merged_spans.append(removed_spans)
        columns = [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(word_counts, pa.int64()),
            pa.array(
                merged_spans,
                pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "n_words", "spans"])

    return remove_spans_udf(text, spans)
