"""Tests for language identification, using held-out accuracy on synthetic languages."""

import random
from statistics import mean

import numpy as np
import pytest

from lapsewise.llm.kernels.features import ngram_counts
from lapsewise.llm.kernels.sparse import softmax
from lapsewise.llm.language import LanguageSettings, fit_language_model, fit_temperature
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def make_labelled_docs(seed, n_docs, word_counts):
    rng = random.Random(seed)
    languages = rng.choices(["en", "de", "es", "el"], [12, 4, 3, 1], k=n_docs)
    return [
        (doc_id, prose(rng, rng.choice(word_counts), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, make_labelled_docs(10, 600, [1, 2, 10, 80]))


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_held_out_accuracy_and_calibration(spark, model):
    rows = model.predict(
        documents(spark, make_labelled_docs(11, 1000, [1, 2, 10, 80]))
    ).collect()
    assert all(row.lang_pred == row.lang for row in rows if row.n_chars > 100)
    accuracy = mean(row.lang_pred == row.lang for row in rows)
    assert accuracy > 0.95 and mean(row.score for row in rows) == pytest.approx(
        accuracy, abs=0.04
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(12)
    text = f"{prose(rng, 3000, 'en')} {prose(rng, 30_000, 'el')}"
    predictions = model.predict(
        documents(spark, [(1, text[:5000]), (2, text)])
    ).orderBy("doc_id")
    prefix_row, full_row = predictions.collect()
    assert prefix_row.lang_pred == "en" and (
        full_row.lang_pred == "el" or full_row.score < prefix_row.score - 0.1
    )


def test_l1_penalty_produces_sparse_weights(training, model):
    dense_model = fit_language_model(training, settings=LanguageSettings(l1=0))
    assert np.count_nonzero(model.weights) < 0.8 * np.count_nonzero(dense_model.weights)


def test_idf_uses_all_rows_when_training_sample_is_capped(training, model):
    sampled_model = fit_language_model(
        training.repartition(5), settings=LanguageSettings(max_rows=24)
    )
    assert sampled_model.languages == ("de", "el", "en", "es") and np.array_equal(
        sampled_model.idf, model.idf
    )
    (feature,) = set(ngram_counts("ß".encode(), 1, 17).index) - set(
        ngram_counts(b"", 1, 17).index
    )
    doc_frequency = training.filter("text LIKE '%ß%'").count()
    assert model.idf[feature] == pytest.approx(1 + np.log(601 / (1 + doc_frequency)))


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(3)).weights, model.weights
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    model = fit_language_model(docs)
    predictions = model.predict(docs)
    undetermined = predictions.filter("lang_pred = 'und'").select("doc_id", "score")
    assert collect_sorted_rows(undetermined) == [
        (doc_id, 0) for doc_id in (None, 3, 4, 5, 9)
    ]
    assert (
        predictions.filter(
            "lang_pred IN ('en', 'de') AND score BETWEEN 0.5 AND 1"
        ).count()
        == 12
    )
    assert_extra_columns_preserved(predictions, ["lang_pred", "score"])
    assert model.accept(docs).count() == 12
    assert_extra_columns_preserved(model.accept(docs))


def test_accept_filters_by_language_and_score(spark, model):
    rng = random.Random(13)
    docs = documents(
        spark, [(1, prose(rng, 50, "en")), (2, prose(rng, 50, "de")), (3, "漢字" * 9)]
    )
    assert collect_sorted_rows(model.accept(docs, min_score=0.9).select("doc_id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        model.accept(docs, 0.9, languages=["de"]).select("doc_id")
    ) == [(2,)]


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = documents(spark, [(1, "some words", None), (2, "12", None)])
    for model in (fit_language_model(docs), fit_language_model(documents(spark, []))):
        assert (
            collect_sorted_rows(model.predict(docs).select("lang_pred", "score"))
            == [("und", 0)] * 2
        )
        assert collect_sorted_rows(model.accept(docs).select("doc_id")) == [(1,)]
        assert model.predict(docs.limit(0)).count() == 0
