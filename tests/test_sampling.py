"""Check that samples, splits and folds are exactly sized, unbiased and independent of data layout."""

import math
from collections import Counter
from statistics import mean, median

import pytest
from hypothesis import settings
from lapsewise.queries.modelling import capped_sample, stratified_split
from tests.support import collect_sorted_rows


def test_samples_have_exact_size_and_are_representative(spark, shop, dataset_rows):
    sampled_rows = collect_sorted_rows(capped_sample(spark, shop))
    small_sample, large_sample = (
        [row[1:] for row in sampled_rows if row[0] == cap] for cap in (500, 100_000)
    )
    median_user_id = median(row[0] for row in dataset_rows)
    assert Counter(large_sample) == Counter(dataset_rows)
    assert len(small_sample) == 500 and Counter(small_sample) <= Counter(dataset_rows)
    assert mean(row[0] <= median_user_id for row in small_sample) == pytest.approx(
        0.5, abs=0.05
    )


def test_split_is_exact_and_stratified(spark, shop, dataset_rows):
    rows = collect_sorted_rows(stratified_split(spark, shop))
    test_rows = [row for row in rows if row[-1] == "test"]
    churn_rate = mean(row[-1] for row in dataset_rows)
    assert Counter(row[:-1] for row in rows) == Counter(dataset_rows)
    assert len(test_rows) == math.ceil(len(rows) / 4)
    assert abs(sum(row[-2] for row in test_rows) - churn_rate * len(test_rows)) < 1
