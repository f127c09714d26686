"""Tests for queries that train a full random forest, checking holdout metrics and invariants."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from lapsewise.functions.rules import AT_RISK_ACTION, LOYAL_ACTION
from lapsewise.queries import churn_sql, inputs_sql, modelling, streams, streams_sql
from lapsewise.schemas import FEATURES
from tests.support import (
    assert_matches_sql,
    pairwise_auc,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def cadence_auc(dataset_rows):
    """Return the baseline ROC AUC from ranking customers by mean cadence alone."""
    return pairwise_auc((row[2], row[-1]) for row in dataset_rows)


@pytest.fixture(scope="module")
def valid_requests(shop):
    requests_sql = (
        f"SELECT request_id, {', '.join(FEATURES)} FROM ({inputs_sql.REQUESTS})"
    )
    return {row[0]: row[1:] for row in fetch_sql_rows(shop, requests_sql)}


@pytest.fixture(scope="module")
def customer_risk(spark, shop):
    return modelling.customer_risk_scoring(spark, shop)


def assert_valid_recommendations(recommendations):
    """Check scoring invariants on ``(five feature values, (proba, at_risk, action))`` pairs."""
    assert len(set(recommendations)) == len(
        {features for features, _ in recommendations}
    )
    for _, (proba, at_risk, action) in recommendations:
        assert 0 <= proba <= 1 and proba == round(proba, 3)
        assert proba == 0.5 or at_risk == (proba > 0.5)
        assert action == (AT_RISK_ACTION if at_risk else LOYAL_ACTION)
    infrequent_risk = mean(
        result[0] for features, result in recommendations if features[1] > 20
    )
    frequent_risk = mean(
        result[0] for features, result in recommendations if features[1] <= 10
    )
    assert infrequent_risk - frequent_risk > 0.3


def count_labelled_rows(dataset_rows):
    return Counter((row[0], row[2], row[-1]) for row in dataset_rows)


def test_training(spark, shop, dataset_rows):
    rows = collect_sorted_rows(modelling.churn_model_train(spark, shop))
    test_rows = [row for row in rows if row[3] == "test"]
    assert Counter(row[:3] for row in rows) == count_labelled_rows(dataset_rows)
    assert len(test_rows) == math.ceil(len(rows) / 4)
    assert {row[4:] for row in rows if row[3] == "train"} == {(None, None)}
    reference_auc, baseline_auc, final_auc = (
        pairwise_auc((row[i], row[2]) for row in test_rows) for i in (1, 4, 5)
    )
    assert [baseline_auc, final_auc] == pytest.approx(
        [reference_auc, reference_auc], abs=0.1
    )
    assert sum(row[5] > 0.5 for row in test_rows) > sum(
        row[4] > 0.5 for row in test_rows
    )


def test_retraining_compares_challenger_with_latest_run(
    spark, shop, dataset_rows, cadence_auc
):
    (run,) = modelling.churn_model_retrain(spark, shop).collect()
    n_test = math.ceil(len(dataset_rows) / 4)
    assert run[:3] == ("entrepot", len(dataset_rows) - n_test, n_test)
    assert run.auc_challenger == pytest.approx(cadence_auc, abs=0.12)
    assert (run.auc_champion, run.decision) == (0.99, "REJETE")


def test_cross_validation(spark, shop, dataset_rows, cadence_auc):
    rows = collect_sorted_rows(modelling.churn_cross_validation(spark, shop))
    assert Counter(row[:3] for row in rows) == count_labelled_rows(dataset_rows)
    assert {row[3] for row in rows} == {1, 2, 3, 4}
    assert pairwise_auc((row[4], row[2]) for row in rows) == pytest.approx(
        cadence_auc, abs=0.08
    )


def test_depth_search(spark, shop, cadence_auc):
    rows = collect_sorted_rows(modelling.forest_depth_search(spark, shop))
    assert [row[0] for row in rows] == [5, 10, 15]
    assert [row[2] for row in rows] == pytest.approx([cadence_auc] * 3, abs=0.12)
    assert [row for row in rows if row[4]] == [max(rows, key=lambda row: row[2])]


def test_feature_importance(spark, shop):
    rows = collect_sorted_rows(modelling.forest_feature_importance(spark, shop))
    importances = [row[2] for row in rows]
    assert {row[1] for row in rows} == set(FEATURES)
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    # In the synthetic data, churn depends on the time between orders, not the order count.
    assert rows[0][1] in ("cadence_moy", "cadence_max", "cadence_min")
    score_drops = {row[1]: row[3] for row in rows}
    assert max(score_drops.values()) > max(score_drops["nb_commandes"], 0.01)


def test_request_scoring(spark, shop, valid_requests):
    rows = collect_sorted_rows(modelling.request_scoring(spark, shop))
    assert [row[:1] for row in rows] == fetch_sql_rows(
        shop, "SELECT #1 FROM predict_requests ORDER BY 1"
    )
    assert {row[0] for row in rows if row[1]} == set(valid_requests)
    assert {row[2:] for row in rows if not row[1]} == {(None, None, None)}
    assert_valid_recommendations(
        [(valid_requests[row[0]], row[2:]) for row in rows if row[1]]
    )


def test_streaming_request_scoring(spark, shop, valid_requests):
    rows = collect_sorted_rows(streams.stream_request_scoring(spark, shop))
    assert [row[0] for row in rows] == sorted(valid_requests)
    assert_valid_recommendations([(valid_requests[row[0]], row[2:]) for row in rows])


def test_customer_scoring(shop, customer_risk):
    assert_matches_sql(
        customer_risk.select("user_id", *FEATURES), shop, churn_sql.SCORING_FEATURES
    )
    assert_valid_recommendations(
        [(row[1:6], row[6:]) for row in collect_sorted_rows(customer_risk)]
    )


def test_streaming_customer_scoring(spark, shop):
    risk_df = streams.stream_customer_risk(spark, shop)
    assert_matches_sql(
        risk_df.select("user_id", *FEATURES), shop, streams_sql.STREAM_SCORING_FEATURES
    )
    assert_valid_recommendations(
        [(row[1:6], row[6:]) for row in collect_sorted_rows(risk_df)]
    )


def test_feature_contributions_sum_to_predicted_probability(spark, shop, customer_risk):
    predictions = {
        row.user_id: row for row in customer_risk.filter("a_risque").collect()
    }
    explanations = defaultdict(list)
    for user_id, *row in collect_sorted_rows(modelling.risk_explanations(spark, shop)):
        explanations[user_id].append(row)
    assert set(explanations) == set(predictions)
    for user_id, rows in explanations.items():
        ranks, names, values, contributions, base_values, probas = zip(*rows)
        assert (
            ranks == (1, 2, 3, 4, 5)
            and list(contributions) == sorted(contributions)[::-1]
        )
        assert dict(zip(names, values)) == {
            name: predictions[user_id][name] for name in FEATURES
        }
        assert base_values[0] + sum(contributions) == pytest.approx(probas[0])
        assert probas[0] == pytest.approx(
            predictions[user_id].probabilite_churn, abs=0.000501
        )
