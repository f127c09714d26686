"""Test that results are unchanged when simulated executor loss drops shuffle outputs mid-job."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from lapsewise.llm import queries
from tests.support import collect_sorted_rows


@contextmanager
def losing_shuffles(spark):
    """Drop shuffle outputs three times, staying below Spark's stage retry limit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    done = threading.Event()

    def drop_shuffle_outputs():
        for seconds in (0.5, 1, 3):
            done.wait(seconds)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        done.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_passage_removal,
        queries.shard_assignments,
        queries.best_inner_products,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = collect_sorted_rows(query(spark, sample_dir))
    with losing_shuffles(spark):
        assert collect_sorted_rows(query(spark, sample_dir)) == expected
