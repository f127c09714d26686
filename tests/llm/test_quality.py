"""Test the factorization machine's held-out accuracy. The low-quality texts are synthetic."""

import random
from itertools import combinations
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewise.llm.kernels.sparse import predict_fm_probability
from lapsewise.llm.quality import QualitySettings, fit_quality_model
from lapsewise.llm.samples import collect_examples
from lapsewise.runtime.literals import literal_table
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(dice, n_words):
    words = prose(dice, n_words).split()
    return dice.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * n_words]
    )


def held_out_accuracy(spark, rows, labels, settings):
    docs = documents(spark, rows)
    n_train = len(rows) // 2
    train_labels = literal_table(spark, list(enumerate(labels))[:n_train], LABEL_SCHEMA)
    scores = (
        fit_quality_model(docs, train_labels, settings=settings).score(docs).collect()
    )
    return mean(
        (row.score >= 0.7) == labels[row.doc_id]
        for row in scores
        if row.doc_id >= n_train
    )


def test_fm_prediction_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    values = rng.normal(size=9)
    weights = rng.normal(size=9)
    factors = rng.normal(0, 0.3, (9, 4))
    interactions = sum(
        left @ right for left, right in combinations(values[:, None] * factors, 2)
    )
    expected = 1 / (1 + np.exp(-(values @ weights + interactions)))
    assert predict_fm_probability(values, weights, factors) == pytest.approx(expected)


def test_distinguishes_prose_from_low_quality_text(spark):
    rng = random.Random(14)
    labels = [int(rng.random() < 0.8) for _ in range(600)]
    rows = [
        *enumerate(
            (prose if label else junk)(rng, rng.randint(20, 200)) for label in labels
        )
    ]
    assert held_out_accuracy(spark, rows, labels, QualitySettings()) > 0.97


def test_learns_word_and_metadata_interactions(spark):
    """The label is the XOR of two features, which a linear model cannot learn."""
    rng = random.Random(15)
    cases = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(800)]
    rows = [
        (
            n,
            f"{'recipe' if is_recipe else 'sermon'} " * 8 + prose(rng, 4),
            "en",
            "web" if is_web else None,
        )
        for n, (is_recipe, is_web) in enumerate(cases)
    ]
    labels = [int(is_recipe != is_web) for is_recipe, is_web in cases]
    assert (
        held_out_accuracy(spark, rows, labels, QualitySettings(metadata=["source"]))
        > 0.95
    )


def test_collect_examples_stops_after_reaching_max_bytes(spark):
    rows = [(-i, i, bytes(800)) for i in range(50)]
    examples = literal_table(spark, rows, "turn long, label int, features binary")
    labels, vectors = collect_examples(examples, max_bytes=2000)
    assert (
        labels.tolist() == [49, 48, 47]
        and [len(vector.index) for vector in vectors] == [100] * 3
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (6, 1),
        (7, None),
        (8, 5),
        (None, 1),
        (99, 0),
    ]
    labels = literal_table(spark, label_rows, LABEL_SCHEMA)
    settings = QualitySettings(metadata=["a.b"])
    models = [
        fit_quality_model(docs.repartition(n), labels, settings=settings)
        for n in (1, 4)
    ]
    assert np.array_equal(models[0].factors, models[1].factors)
    scored = models[0].score(docs)
    assert scored.filter(col("score").between(0, 1)).count() == len(
        make_edge_case_rows()
    )
    assert scored.filter("doc_id IN (3, 4)").select("score").distinct().count() == 1
    assert scored.filter("doc_id IN (6, 7)").select("score").distinct().count() == 2
    assert_extra_columns_preserved(scored, ["score"])


def test_scores_default_to_one_half_without_training_data(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, literal_table(spark, [(1, 1)], LABEL_SCHEMA))
    assert collect_sorted_rows(model.score(docs).select("score")) == [(0.5,), (0.5,)]
    assert model.score(empty_df).count() == 0
