"""Model lifecycle tests using small forests: training, saving, promotion and rejection."""

import json
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapsewise.models.forest import (
    Forest,
    ForestSettings,
    fit_forest,
    prepare_training_examples,
)
from lapsewise.models.logistic import fit_logistic
from lapsewise.plans.reporting import explore
from lapsewise.queries.modelling import churn_logistic_baseline
from lapsewise.runtime.files import Files
from lapsewise.schemas import FEATURES
from tests.support import collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, max_depth=3)


def newton_probabilities(rows):
    data = np.array([row[1:] for row in rows], dtype=float)
    features, labels = data[:, :-1], data[:, -1]
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    design = np.column_stack(
        [np.ones(len(rows)), (features - features.mean(axis=0)) / scale]
    )
    ridge = np.diag([0] + [0.01] * 5)
    weights = np.zeros(6)
    for _ in range(30):
        proba = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (proba - labels) / len(rows) + ridge @ weights
        hessian = design.T * (proba * (1 - proba)) @ design / len(rows) + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return proba.tolist()


def test_interrupted_save_leaves_champion_unchanged(dataset, warehouse):
    store = warehouse.models()
    model = fit_forest(prepare_training_examples(dataset), SMALL_FOREST_SETTINGS)
    store.publish(model, {"auc": 0.7})
    with patch.object(Files, "write_json", side_effect=OSError), pytest.raises(OSError):
        store.publish(model, {"auc": 0.8})
    assert json.loads(store.champion_metrics()) == {"auc": 0.7}


def test_loaded_model_uses_saved_feature_order(dataset, warehouse):
    store = warehouse.models()
    model = fit_forest(prepare_training_examples(dataset), SMALL_FOREST_SETTINGS)
    store.publish(replace(model, features=FEATURES[::-1]), {})
    reversed_features_df = dataset.toDF("user_id", *FEATURES[::-1], "churn")
    assert collect_sorted_rows(
        store.load().score(reversed_features_df)
    ) == collect_sorted_rows(model.score(dataset))


def test_forest_is_independent_of_partitioning(dataset):
    models = [
        fit_forest(
            prepare_training_examples(dataset.repartition(n)), SMALL_FOREST_SETTINGS
        )
        for n in (1, 5)
    ]
    assert collect_sorted_rows(models[0].score(dataset)) == collect_sorted_rows(
        models[1].score(dataset)
    )


@pytest.fixture
def noisy(spark):
    features = [(F.abs(F.hash("id", lit(name))) % 30).alias(name) for name in FEATURES]
    churn_label = (F.abs(F.hash("id")) % 30 < col("cadence_moy")).cast("int")
    return spark.range(9000).select("id", *features).withColumn("churn", churn_label)


def test_forest_is_independent_of_core_count(noisy):
    scores = []
    for cores in (2, 16):
        with patch.object(SparkContext, "defaultParallelism", cores):
            model = fit_forest(
                prepare_training_examples(noisy.repartition(cores)),
                SMALL_FOREST_SETTINGS,
            )
        scores.append(collect_sorted_rows(model.score(noisy)))
    assert scores[0] == scores[1]


def test_tree_size_is_limited_only_by_max_depth(noisy):
    examples = prepare_training_examples(noisy)
    medium_forest, deep_forest = (
        fit_forest(examples, ForestSettings(3, depth)).forest for depth in (10, 15)
    )
    assert (
        isinstance(deep_forest, Forest)
        and [tree.depth for tree in deep_forest.trees] == [15] * 3
    )
    assert deep_forest.totalNumNodes > 2 * medium_forest.totalNumNodes


def test_exploration_stores_preview_and_sorted_correlations(
    dataset, dataset_rows, warehouse
):
    report = explore(dataset, warehouse)
    assert [tuple(row) for row in report.preview.collect()] == sorted(dataset_rows)[:5]
    correlations = np.corrcoef(np.array([row[1:] for row in dataset_rows]).T)[-1, :-1]
    reported_values = [row.amount for row in report.statistics.collect()]
    assert reported_values[-len(FEATURES) :] == pytest.approx(sorted(correlations))


def test_fitted_forest_has_no_training_summary(dataset):
    assert not fit_forest(
        prepare_training_examples(dataset), SMALL_FOREST_SETTINGS
    ).forest.hasSummary


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_models_predict_that_class_with_probability_one(dataset, label):
    single_class_df = dataset.filter(col("churn") == label)
    forest = fit_forest(
        prepare_training_examples(single_class_df), SMALL_FOREST_SETTINGS
    )
    assert collect_sorted_rows(
        forest.score(single_class_df).select("proba").distinct()
    ) == [(label,)]
    assert collect_sorted_rows(
        single_class_df.select(fit_logistic(single_class_df).probability()).distinct()
    ) == [(label,)]


def test_logistic_model_converges_to_unique_optimum(spark, shop, dataset_rows):
    proba_by_user = dict(
        zip([row[0] for row in dataset_rows], newton_probabilities(dataset_rows))
    )
    actual = collect_sorted_rows(churn_logistic_baseline(spark, shop))
    assert [row[:2] for row in actual] == sorted(
        (row[0], row[-1]) for row in dataset_rows
    )
    expected = [max(proba_by_user[row[0]], 0.001) for row in actual]
    assert [row[2] for row in actual] == pytest.approx(expected, rel=1e-6)
