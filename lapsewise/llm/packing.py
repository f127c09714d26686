"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length (Ding et al. 2024). Chunks are
hash-partitioned into bounded groups, each a representative sample of chunk lengths, and each group
is packed independently by ``kernels.bins.best_fit_decreasing``. Packing shuffles only lengths,
never texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from lapsewise.llm import corpus
from lapsewise.llm.kernels.arrays import iter_text_bytes
from lapsewise.llm.kernels.bins import best_fit_decreasing
from lapsewise.operators.skew import repeat_rows, salted_join
from lapsewise.runtime.files import Files
from lapsewise.runtime.scratch import materialize

CAPACITIES = (512, 1024, 2048, 4096, 8192)

_CHUNK_SCHEMA = "doc_id long, text_key binary, copy long, start long, n_tokens long"


def sequence_costs(
    capacities: Sequence[int] = CAPACITIES,
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    Each sequence has a fixed ``overhead``, and attention doubles the cost per token at a length of
    ``attention_span``.
    """
    return {size: overhead + size * (1 + size / attention_span) for size in capacities}


def token_ids(
    spark: SparkSession, tokenizer_path: str, separator: int | None = None
) -> Column:
    """Encode ``text`` as token ids for packing, using the ``tokenizers`` file at ``tokenizer_path``.

    ``separator`` is appended to each text, and a null text yields only the separator. Special tokens
    in the text are encoded as plain text. Executors need the ``tokenizers`` package, but not the file.
    """
    tokenizer_json = Files(spark).read_text(tokenizer_path)
    suffix = [] if separator is None else [separator]

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = (text.decode(errors="replace") for text in iter_text_bytes(batch))
            ids = (
                tokenizer.encode(text, add_special_tokens=False).ids + suffix
                for text in texts
            )
            yield pa.array(
                [np.array(tokens, np.int32) for tokens in ids], pa.list_(pa.int32())
            )

    return encode("text")


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    length: Column | None = None,
    group_pieces: int = 8192,
) -> DataFrame:
    """Assign document chunks to training sequences, returning one row per chunk.

    ``costs`` maps each allowed sequence length to its cost. ``length`` is a document's token count
    and defaults to its word count; pass the size of ``token_ids`` to pack with a tokenizer.

    Each chunk covers ``n_tokens`` from token ``start`` of the document identified by ``doc_id`` and
    ``text_key``. It is placed at ``offset`` in ``sequence_id``, whose length is ``capacity``.
    Duplicate rows are all packed and distinguished by the zero-based ``copy``. Ids may be null. A
    null, negative or zero length gives one empty chunk. The result does not depend on partitioning:
    chunks of equal length are ordered by a hash of their key columns. Other columns are not read,
    and empty input gives empty output.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if min(costs, default=0) < 1:
        raise ValueError("give one positive sequence length at least")
    length = corpus.word_count() if length is None else length
    chunks = _split_into_chunks(docs, length, max(costs))
    n_groups = max(ceil(chunks.count() / group_pieces), 1)

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("draw", "ascending")])
        bins, offsets, capacities = best_fit_decreasing(
            group["n_tokens"].to_pylist(), costs
        )
        assignments = {
            "sequence_id": np.array(bins) * n_groups + group["group"].to_numpy(),
            "capacity": np.array(capacities)[bins],
            "offset": np.array(offsets),
        }
        chunk_table = group.drop_columns(["draw", "group"])
        return pa.table(
            dict(zip(chunk_table.column_names, chunk_table.columns)) | assignments
        )

    return (
        chunks.withColumn("draw", xxhash64("doc_id", "text_key", "copy", "start"))
        .withColumn("group", pmod("draw", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{_CHUNK_SCHEMA}, sequence_id long, capacity long, offset long"
        )
    )


def assemble_sequences(
    docs: DataFrame, chunks: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build packed sequences: ``sequence_id``, ``capacity``, unpadded ``tokens`` and ``segments``.

    ``tokens`` is the array whose size was used for packing, and defaults to the document's words.
    The segments hold each chunk's ``doc_id``, ``offset`` and ``n_tokens``, for attention masks.
    """
    tokens = (
        regexp_extract_all("text", lit(corpus.WORD), 0) if tokens is None else tokens
    )
    doc_tokens = docs.select(corpus.row_key().alias("row_key"), tokens.alias("tokens"))
    keyed = chunks.withColumn("row_key", corpus.row_key(col("text_key")))
    token_slice = F.slice(
        "tokens", col("start").cast("int") + 1, col("n_tokens").cast("int")
    )
    chunk_tokens = (
        keyed.select("row_key", "start", "n_tokens")
        .distinct()
        .join(doc_tokens.dropDuplicates(["row_key"]), "row_key")
        .select("row_key", "start", coalesce(token_slice, array()).alias("tokens"))
    )
    segment = struct("offset", "n_tokens", "doc_id", "tokens")
    sequences = (
        salted_join(keyed, chunk_tokens, ["row_key", "start"], ["copy"])
        .groupBy("sequence_id", "capacity")
        .agg(array_sort(collect_list(segment)).alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        flatten("parts.tokens").alias("tokens"),
        transform("parts", lambda part: part.dropFields("tokens")).alias("segments"),
    )


def _split_into_chunks(docs: DataFrame, length: Column, max_length: int) -> DataFrame:
    """Split each copy of each document into chunks of ``max_length`` tokens plus any remainder."""
    doc_lengths = docs.select(
        corpus.doc_id(),
        corpus.text_key().alias("text_key"),
        greatest(length.cast("long"), lit(0)).alias("length"),
    )
    copies = repeat_rows(
        materialize(doc_lengths.groupBy(doc_lengths.columns).count()), "count"
    )
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(max_length))
    n_tokens = least(col("length") - col("start"), lit(max_length)).alias("n_tokens")
    chunks = copies.withColumn("start", explode(starts))
    return chunks.select("doc_id", "text_key", "copy", "start", n_tokens)
