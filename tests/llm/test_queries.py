"""Test the predefined corpus queries on the sample tables."""

import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, crc32, lit, when

from lapsewise.llm import queries, queries_sql
from lapsewise.llm.__main__ import main
from tests.llm.corpora import tokenize_text
from tests.support import assert_rows_equal, pairwise_auc, collect_sorted_rows


@pytest.fixture(scope="module")
def tables(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{Path(sample_dir, name)}.parquet'")
    return connection


@pytest.fixture(scope="module")
def texts(tables):
    return dict(tables.sql("SELECT doc_id, text FROM documents").fetchall())


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.exact_copy_verdicts, queries_sql.EXACT_DUPLICATE_RESULTS),
        (queries.best_inner_products, queries_sql.BEST_INNER_PRODUCTS),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["near copies", "exact copies", "inner products", "passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, tables, query, sql):
    actual = query(spark, sample_dir)
    expected = tables.sql(sql)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def test_quality_scores_rank_held_out_documents(spark, sample_dir, tables):
    labels = dict(tables.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 4) == 2) for row in rows)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert pairwise_auc((row.score, label) for row, label in held_out) > 0.99
    assert sum(row.predicted == label for row, label in held_out) > 0.97 * len(held_out)


def test_predicts_language_of_held_out_documents(spark, sample_dir, tables):
    languages = dict(tables.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 3) == 1) for row in rows)
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    overrides = {
        "documents": {
            "lang": when(checksum % 3 == 1, "xx").otherwise(col("lang")),
            "source": lit(""),
        },
        "labels": {"quality": when(checksum % 4 == 2, 0).otherwise(col("quality"))},
    }
    for name, columns in overrides.items():
        modified_df = spark.read.parquet(f"{sample_dir}/{name}.parquet").withColumns(
            columns
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.quality_scores, queries.language_predictions):
        assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
            query(spark, sample_dir)
        )


def test_shard_assignments(spark, sample_dir, texts):
    assignments = queries.shard_assignments(spark, sample_dir)
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows")
        for n, t in texts.items()
    ]
    assert_rows_equal(
        assignments.select("doc_id", "size", "text_crc32", "law"), expected
    )
    sizes = collect_sorted_rows(
        assignments.groupBy("shard").agg(count_distinct("slot"), F.max("slot") + 1)
    )
    assert [row[0] for row in sizes] == list(range(16))
    assert all(
        slots == end and 0 <= slots - len(texts) // 16 <= 1 for _, slots, end in sizes
    )


def test_cli_packs_all_tokens(spark, sample_dir, texts, tmp_path):
    main(["packed_pieces", "--data", sample_dir, "--output", f"{tmp_path}/pieces"])
    packed = (
        spark.read.parquet(f"{tmp_path}/pieces")
        .groupBy("doc_id")
        .agg(F.sum("n_tokens"))
    )
    assert_rows_equal(
        packed, [(doc_id, len(tokenize_text(text))) for doc_id, text in texts.items()]
    )


def test_mix_allocation_sums_to_total_word_count(spark, sample_dir, texts):
    rows = queries.mix_allocation(spark, sample_dir).collect()
    total_words = sum(len(tokenize_text(text)) for text in texts.values())
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(total_words, rel=0.02)


def test_replaces_pii_and_leaves_other_texts_unchanged(
    spark, sample_dir, tables, texts
):
    pattern = r"[a-z]+\.\d+@[a-z0-9.]+|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    pii_matches = tables.sql(
        f"SELECT doc_id, regexp_extract_all(text, '{pattern}') FROM documents"
    )
    pii_matches = dict(pii_matches.fetchall())
    assert any(pii_matches.values())
    for row in queries.pseudonymised_texts(spark, sample_dir).collect():
        assert not any(value in row.text for value in pii_matches[row.doc_id])
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
