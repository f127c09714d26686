"""Test that saving and loading a classifier preserves its settings and scores."""

import pytest
from pyspark.errors import AnalysisException

from lapsewise.llm.language import LanguageSettings, fit_language_model
from lapsewise.llm.quality import QualitySettings, fit_quality_model
from lapsewise.llm.stored_models import load_model, save_model
from lapsewise.runtime.literals import literal_table
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("training_rows", [make_edge_case_rows(), []])
def test_language_model_round_trips(spark, tmp_path, training_rows):
    docs = documents(spark, make_edge_case_rows())
    settings = LanguageSettings(hash_bits=10)
    model = fit_language_model(documents(spark, training_rows), settings=settings)
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.settings, loaded.languages) == (settings, model.languages)
    assert collect_sorted_rows(loaded.predict(docs)) == collect_sorted_rows(
        model.predict(docs)
    )


def test_quality_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    settings = QualitySettings(("source",), hash_bits=10)
    labels = literal_table(
        spark, [(1, 1), (2, 0), (6, 1)], "doc_id bigint, quality int"
    )
    model = fit_quality_model(docs, labels, settings=settings)
    save_model(spark, model, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.settings == settings
    assert collect_sorted_rows(loaded.score(docs)) == collect_sorted_rows(
        model.score(docs)
    )
