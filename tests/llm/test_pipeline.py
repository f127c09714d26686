"""End-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lapsewise.runtime.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    tokenize_text,
)


def test_each_stage_transforms_input_and_preserves_clean_documents(spark):
    rng = random.Random(20)
    languages = ["en", "de", "es"] * 30
    sources = ["books"] + ["news"] * 3 + ["web"] * 6
    clean_rows = [
        (n, prose(rng, 100, lang), lang, sources[n % 10])
        for n, lang in enumerate(languages)
    ]
    duplicates = [(-1, clean_rows[0][1].upper()), (102, f"{clean_rows[3][1]} end")]
    rows_to_drop = [(100, None), (101, "404 - 500"), *duplicates]
    docs, ids_by_stage = documents(spark, clean_rows + rows_to_drop), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, ""))
        assert docs.dtypes == stage_input.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[:3] == [[-1, *range(90), 102], [*range(90), 102], [*range(90)]]
    assert Counter(row.source for row in docs.collect()) == {
        "books": 27,
        "news": 42,
        "web": 21,
    }

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sorted((piece.doc_id, piece.n_tokens) for piece in pieces) == [
        (n, 100) for n in ids_by_stage[3]
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_lengths = Counter()
    for piece in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed_lengths[piece.doc_id, piece.copy] += piece.n_tokens
    input_lengths = {(row[0], len(tokenize_text(row[1]))) for row in rows}
    assert bool(packed_lengths) == bool(rows) and all(
        (key[0], n) in input_lengths for key, n in packed_lengths.items()
    )
    assert not {3, 4, 5, 7, 9} & {doc_id for doc_id, _ in packed_lengths}
