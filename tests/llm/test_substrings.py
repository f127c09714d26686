"""Test substring deduplication against a brute-force index of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lapsewise.llm.kernels import superkmers
from lapsewise.llm.substrings import find_heavy_minimisers, remove_repeated_passages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    tokenize_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force(rows, window):
    def iter_windows(text):
        words = tokenize_text(text)
        return enumerate(zip(*[words[offset:] for offset in range(window)]))

    min_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, ngram in iter_windows(text):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        duplicate_starts = [
            i
            for i, ngram in iter_windows(text)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(tokenize_text(text)) if i not in removed
        ]
        yield doc_id, len(retained_words) + len(removed), len(removed), retained_words


def assert_matches_brute_force(spark, rows, window=13, **options):
    cleaned = remove_repeated_passages(documents(spark, rows), window, **options)
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tokenize_text(r.text))
        for r in cleaned.collect()
    ]
    assert sorted(actual, key=str) == sorted(brute_force(rows, window), key=str)


@pytest.fixture(scope="module")
def tangled():
    """Generate texts with shared passages and lines, near and exact duplicates, and repetition."""
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (3, 9, 12, 13, 14, 60)] + [
        "la " * 30,
        "la di " * 20,
    ]
    texts = [
        "\n".join(
            rng.choice([prose(rng, 15), rng.choice(passages)]) for _ in range(n % 6)
        )
        for n in range(150)
    ]
    texts += [
        apply_random_edits(rng, text, rng.randrange(3))
        for text in rng.choices(texts, k=100)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "window, bucket_bytes", [(13, 2**23), (13, 900), (5, 4000), (2, 900), (1, 900)]
)
def test_matches_brute_force_for_any_window_and_bucket_size(
    spark, tangled, window, bucket_bytes
):
    assert_matches_brute_force(spark, tangled, window, bucket_bytes=bucket_bytes)


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows())


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c  a b c"),
        (2, " x\n\na\tb c\ny z a b c"),
        (3, "A b c\n"),
        (4, None),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), window=3)
    spans = [{"start": 1, "stop": 4}, {"start": 6, "stop": 9}]
    expected = [(*rows[0], []), (2, " x\n\ny z ", spans), (*rows[2], []), (4, None, [])]
    assert_rows_equal(cleaned.select("doc_id", "text", "removed_spans"), expected)


def test_duplicate_windows_are_detected_in_original_input(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d"),
        (3, "b c d"),
        (4, "x y a b c z"),
        (5, "x y z"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), window=3)
    assert [
        row[1] for row in collect_sorted_rows(cleaned.select("doc_id", "n_removed"))
    ] == [0, 3, 3, 3, 0]


def test_handles_empty_input_and_preserves_extra_columns(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()[:5]))
    assert_extra_columns_preserved(remove_repeated_passages(docs), ["n_words"])


def test_boilerplate_line_does_not_cause_bucket_skew(spark):
    rng, buckets = random.Random(4), 64
    line = prose(rng, 9)
    rows = [(n, f"{prose(rng, 12)} {line} {prose(rng, 12)}") for n in range(2000)]
    ids, texts = zip(*rows)
    batch = pa.record_batch(
        {"doc_id": ids, "tag": np.zeros(len(ids), np.int32), "text": texts}
    )

    def max_bucket_fraction(hot_keys):
        packed = superkmers.pack_by_bucket(
            superkmers.cut(batch, 13, 3, hot_keys), buckets
        )
        sizes = [
            superkmers.unpack(packed.slice(i, 1)).nbytes for i in range(len(packed))
        ]
        return max(sizes) / sum(sizes)

    assert max_bucket_fraction(np.empty(0, np.uint64)) > 8 / buckets
    hot_keys = find_heavy_minimisers(
        documents(spark, rows), 13, 3, sum(map(len, texts)) / 4 / buckets
    )
    assert len(hot_keys) < 10 and max_bucket_fraction(hot_keys) < 2 / buckets


@pytest.mark.parametrize("buckets", [1, 200, 10**9])
def test_pack_and_unpack_round_trip_for_any_bucket_count(tangled, buckets):
    ids, texts = zip(*tangled)
    batch = pa.record_batch(
        {"doc_id": ids, "tag": np.array(ids, np.int32), "text": texts}
    )
    kmers = superkmers.deduplicate_superkmers(
        superkmers.cut(batch, 13, 3, np.empty(0, np.uint64))
    )
    sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
    unpacked = superkmers.unpack(superkmers.pack_by_bucket(kmers, buckets))
    assert unpacked.sort_by(sort_keys) == kmers.drop_columns("route").sort_by(sort_keys)


def test_passages_are_deduplicated_within_task_before_shuffle():
    text = prose(random.Random(5), 100)
    batch = pa.record_batch(
        {"doc_id": [7, 3, 9], "tag": np.zeros(3, np.int32), "text": [text] * 3}
    )
    kmers = superkmers.deduplicate_superkmers(
        superkmers.cut(batch, 13, 3, np.empty(0, np.uint64))
    )
    duplicates, to_shuffle = superkmers.split_known_duplicates(kmers)
    assert set(to_shuffle["doc_id"].to_pylist()) == {3}
    assert [tuple(span.values()) for span in duplicates.to_pylist()] == [
        (7, 0, 0, 100),
        (9, 0, 0, 100),
    ]
