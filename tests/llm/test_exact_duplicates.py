"""Tests for streaming exact deduplication against a reference that groups by the full text."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from lapsewise.llm.exact_duplicates import CopyIndex, drop_exact_duplicates
from tests.llm.corpora import (
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    has_no_python_udfs,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.fixture
def deliver(spark, tmp_path):
    def append_rows(rows):
        with_clashing_columns(documents(spark, rows)).write.mode("append").parquet(
            source_dir
        )

    source_dir = str(tmp_path / "in coming")
    return append_rows


@pytest.fixture
def index(spark, tmp_path):
    return lambda **options: CopyIndex(
        spark, str(tmp_path / "in coming"), str(tmp_path / "index"), **options
    )


def test_handles_edge_case_rows(deliver, index, capsys):
    rows = [
        *make_edge_case_rows(),
        (20, "École"),
        (21, "éCOLE"),
        (22, "ÉCOLE"),
        (23, "École "),
    ]
    deliver(rows)
    result = index().update().verdicts()
    assert_rows_equal(result.drop("locator"), brute_force(rows))
    assert has_no_python_udfs(result, capsys)


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_persists_state_across_runs_and_resolves_hash_collisions(
    deliver, index, tmp_path, digest_bytes
):
    rng, all_rows = random.Random(9), []
    texts = [prose(rng, 4) for _ in range(300)]
    ids = rng.sample(range(900), 900)
    for id_chunk in (ids[:300], ids[300:600], ids[600:]):
        all_rows += (
            rows := [
                (doc_id, rng.choice([texts[0], *rng.sample(texts, 2)]))
                for doc_id in id_chunk
            ]
        )
        deliver(rows)
        result = index(digest_bytes=digest_bytes).update().verdicts()
        assert_rows_equal(result.drop("locator"), brute_force(all_rows))
    assert list((tmp_path / "index" / "state").rglob("*.changelog"))


def test_counts_backdated_file_and_replayed_batch_exactly_once(
    deliver, index, tmp_path
):
    deliver([(1, "a"), (2, "b")])
    index(digest_bytes=0).update()
    existing_files = set((tmp_path / "in coming").iterdir())
    deliver([(3, "A"), (0, "B"), (4, "c")])
    for file in set((tmp_path / "in coming").iterdir()) - existing_files:
        os.utime(file, (10**6, 10**6))

    def record_then_fail(*args, original_record=CopyIndex._record):
        original_record(*args)
        raise RuntimeError("simulated stop")

    failure_patch = patch.object(CopyIndex, "_record", record_then_fail)
    with failure_patch, pytest.raises(Exception, match="simulated stop"):
        index(digest_bytes=0).update()
    result = index(digest_bytes=0).update().update().verdicts()
    groups = [(0, 2, 2), (1, 3, 2), (2, 2, 2), (3, 3, 2), (4, 4, 1)]
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id) for doc_id, keep_id, size in groups
    ]
    assert collect_sorted_rows(result.drop("text_sha256", "locator")) == expected


def test_update_rereads_only_files_with_matching_digests(deliver, index, tmp_path):
    deliver([(1, "never seen again")])
    unmatched_files = list((tmp_path / "in coming").glob("*.parquet"))
    deliver([(2, "seen again")])
    index().update()
    deliver([(3, "Seen again")])
    columns = index()._source_columns()
    for file in unmatched_files:
        file.write_text("made up, and no longer Parquet")
    with patch.object(CopyIndex, "_source_columns", return_value=columns):
        result = index().update().verdicts()
    assert collect_sorted_rows(result.select("doc_id", "keep_id")) == [
        (1, 1),
        (2, 3),
        (3, 3),
    ]


def test_update_fails_when_digest_match_cannot_be_verified(deliver, index, tmp_path):
    deliver([(1, "a")])
    index().update()
    for file in (tmp_path / "in coming").glob("*.parquet"):
        file.unlink()
    deliver([(2, "a")])
    with pytest.raises(Exception, match="rows were taken out"):
        index().update()


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduplicated = drop_exact_duplicates(docs)
    expected = Counter(
        (row[0],) for row in brute_force(make_edge_case_rows()) if row[3]
    )
    assert (
        deduplicated.columns == docs.columns
        and Counter(collect_sorted_rows(deduplicated.select("doc_id"))) == expected
    )
    assert set(collect_sorted_rows(deduplicated)) <= set(collect_sorted_rows(docs))
    assert_extra_columns_preserved(deduplicated)


def test_handles_empty_input(spark, index):
    assert index().verdicts().count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
