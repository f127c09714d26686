"""Convert texts into shingle sets ordered by document frequency.

Distinct texts are hash-partitioned into blocks. Each block requests its shingles' counts from the
buckets, at four bytes per shingle, and receives counts only for shingles that also occur in another
text. A shingle found in a third of the corpus is therefore sent once per block, and its posting
list is never built.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lapsewise.llm import corpus
from lapsewise.llm.kernels import shingles

_BLOCKS_PER_POOL = 2**17
_COUNTS = "bucket long, block long, names binary, counts binary"
_PROFILE = (
    "text_key binary, set_key binary, size long, shared array<long>, "
    "list_entries double, centrality double"
)


def profile_texts(
    docs: DataFrame, width: int, threshold: Fraction, parts: int
) -> DataFrame:
    """Return one shingle set profile per distinct text, using ``parts`` blocks and buckets.

    Null texts are treated as empty. ``size`` is the number of shingles, and texts with identical
    shingle sets have the same ``set_key``. ``shared`` lists the 64-bit hashes of shingles that also
    occur in other texts, rarest first. It is empty if there are too few for any match to reach the
    threshold, which is true of most texts. ``list_entries`` is the total length of the posting
    lists for the set's prefix. ``centrality`` weighs the shingles that are as frequent as the set's
    median shingle against the rarer ones, so it is highest for the original among edited, truncated
    or extended copies.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"]):
                yield shingles.build_count_requests(
                    block.as_py(), texts.values, width, parts
                )

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, responses in zip(batch["texts"], batch["answers"]):
                yield shingles.build_set_profiles(
                    texts.values, responses.values, width, parts, threshold
                )

    block = pmod(xxhash64(corpus.text()), lit(parts)).alias("block")
    blocks = docs.groupBy(block).agg(collect_set(corpus.text()).alias("texts"))
    responses = (
        _build_count_responses(blocks.mapInArrow(build_requests, _COUNTS), parts)
        .groupBy("block")
        .agg(collect_list(struct("names", "counts")).alias("answers"))
    )
    return blocks.join(responses, "block", "left").mapInArrow(build_profiles, _PROFILE)


def _build_count_responses(requests: DataFrame, n_blocks: int) -> DataFrame:
    """Compute each bucket's responses to the blocks' count requests.

    With very many blocks, requests are first aggregated in pools to bound each task's input size.
    """
    if n_blocks <= _BLOCKS_PER_POOL:
        by_bucket = requests.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda table: shingles.answer_counts(table, None), _COUNTS
        )
    pool = floor(col("block") / _BLOCKS_PER_POOL)
    by_pool = requests.withColumn("pool", pool).groupBy("bucket", "pool")
    pooled_requests = by_pool.applyInArrow(shingles.pool_questions, _COUNTS)
    pooled_responses = _build_count_responses(
        pooled_requests, ceil(n_blocks / _BLOCKS_PER_POOL)
    ).groupBy("bucket", "block")
    return by_pool.cogroup(pooled_responses).applyInArrow(
        shingles.answer_counts, _COUNTS
    )
