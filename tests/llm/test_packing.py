"""Test sequence packing with hand-computed bin assignments and document round trips."""

import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.llm.kernels.bins import best_fit_decreasing
from lapsewise.llm.packing import (
    assemble_sequences,
    pack_documents,
    sequence_costs,
    token_ids,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    tokenize_text,
)
from tests.support import collect_sorted_rows

COSTS = sequence_costs((32, 64, 128), overhead=4, attention_span=1024)


def assert_round_trip(docs, rows, pieces):
    sequences = {
        row.sequence_id: row for row in assemble_sequences(docs, pieces).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        tokens = sequences[piece.sequence_id].tokens[
            piece.offset : piece.offset + piece.n_tokens
        ]
        tokens_by_doc[piece.doc_id, piece.text_key, piece.copy] += tokens
    actual = Counter((key[0], tuple(words)) for key, words in tokens_by_doc.items())
    assert actual == Counter((row[0], tuple(tokenize_text(row[1]))) for row in rows)
    for sequence in sequences.values():
        assert sum(segment.n_tokens for segment in sequence.segments) == len(
            sequence.tokens
        )
        assert len(sequence.tokens) <= sequence.capacity
    return sequences.values()


def test_best_fit_minimizes_remaining_capacity():
    assert best_fit_decreasing([8, 5, 4, 1], {10: 1}) == (
        [0, 1, 1, 1],
        [0, 0, 5, 9],
        [10, 10],
    )


def test_opens_bin_size_with_lowest_cost_per_token():
    assert best_fit_decreasing([6, 6, 6], {10: 10, 20: 20})[2] == [20]
    assert best_fit_decreasing([6, 6, 6], {10: 10, 20: 40})[2] == [10, 10, 10]


def test_underfilled_bin_is_downsized():
    """The second 9 opens a size-12 bin to leave room for the 3, but the 3 goes in the first bin."""
    assert best_fit_decreasing([9, 9, 3], {9: 10, 12: 12}) == (
        [0, 1, 0],
        [0, 0, 9],
        [12, 9],
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 128), max_size=60))
def test_bins_have_contiguous_offsets_and_minimal_capacity(lengths):
    lengths.sort(reverse=True)
    bins, offsets, capacities = best_fit_decreasing(lengths, COSTS)
    token_counts = [0] * len(capacities)
    for length, bin_index, offset in zip(lengths, bins, offsets):
        assert offset == token_counts[bin_index]
        token_counts[bin_index] += length
    assert capacities == [
        min(size for size in COSTS if size >= count) for count in token_counts
    ]


@pytest.mark.usefixtures("many_partitions")
def test_packs_each_token_once_with_low_padding(spark):
    rng = random.Random(18)
    rows = [(n, prose(rng, int(rng.lognormvariate(3, 1)))) for n in range(1500)]
    docs = documents(spark, rows)
    pieces = pack_documents(docs, COSTS, group_pieces=300)
    sequences = assert_round_trip(docs, rows, pieces)
    assert sum(len(s.tokens) for s in sequences) > 0.98 * sum(
        s.capacity for s in sequences
    )
    assert pieces.count() == sum(
        max(-(-len(tokenize_text(row[1])) // 128), 1) for row in rows
    )
    assert collect_sorted_rows(
        pack_documents(docs.repartition(3), COSTS, group_pieces=300)
    ) == collect_sorted_rows(pieces)


def test_packed_token_ids_decode_to_original_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to a folder that holds byte_bpe_50k.json")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    eos_id = 50_256
    texts = [
        "Grüße,\n  world 🌿",
        "spelled out: <|endoftext|>",
        None,
        prose(random.Random(0), 20),
    ]
    docs = documents(spark, list(enumerate(texts)))
    ids = token_ids(spark, tokenizer_path, eos_id)
    decoded = {}
    for sequence in assemble_sequences(
        docs, pack_documents(docs, COSTS, F.size(ids)), ids
    ).collect():
        for segment in sequence.segments:
            *content_ids, last_id = sequence.tokens[
                segment.offset : segment.offset + segment.n_tokens
            ]
            decoded[segment.doc_id] = (
                tokenizers.Tokenizer.from_file(tokenizer_path).decode(content_ids),
                last_id,
            )
    assert decoded == {
        doc_id: (text or "", eos_id) for doc_id, text in enumerate(texts)
    }


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces = pack_documents(
        documents(spark, [(1, "a b c")] * 1000), COSTS, group_pieces=100
    )
    assert max(Counter(row.sequence_id % 10 for row in pieces.collect()).values()) < 150


def test_input_is_scanned_once(spark):
    docs = documents(spark, [(1, "a b"), (2, "c")])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        pack_documents(docs.mapInArrow(count_rows, docs.schema)).count()
        == rows_read.value
        == 2
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert_round_trip(docs, make_edge_case_rows(), pack_documents(docs))


def test_handles_explicit_lengths_and_empty_input(spark):
    docs = documents(spark, [(-5, "a"), (None, "b"), (300, "c")])
    pieces = pack_documents(docs, COSTS, length=col("doc_id")).select(
        "doc_id", "start", "n_tokens"
    )
    expected_splits = [(300, 0, 128), (300, 128, 128), (300, 256, 44)]
    assert collect_sorted_rows(pieces) == [(None, 0, 0), (-5, 0, 0), *expected_splits]
    assert pack_documents(documents(spark, [])).count() == 0
