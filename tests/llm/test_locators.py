"""Tests for fetching rows by their physical location."""

from unittest.mock import patch

import pytest

from lapsewise.llm import locators
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "condition", ["id % 7 = 0 OR id BETWEEN 32765 AND 32770", "id < 0"]
)
@pytest.mark.parametrize("bitmaps_per_pass", [4, 1000])
def test_fetches_exactly_the_requested_rows(
    spark, tmp_path, condition, bitmaps_per_pass
):
    spark.range(0, 210_000, numPartitions=3).write.parquet(f"{tmp_path}/source")
    source = spark.read.parquet(f"{tmp_path}/source")
    requested = source.filter(condition).select("id", locators.locator())
    with patch.object(locators, "_BITMAPS_PER_PASS", bitmaps_per_pass):
        fetched = locators.fetch_rows(
            source, requested.union(requested), f"{tmp_path}/fetched"
        )
    assert collect_sorted_rows(
        fetched.select("id", "locator.*")
    ) == collect_sorted_rows(requested.select("id", "locator.*"))
