"""Helpers for starting and awaiting streaming jobs.

Every job takes ``every``, a trigger interval such as ``"1 minute"``. If it is omitted, the job
processes all available data and stops, which suits scheduled runs.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewise.runtime.session import session_defaults
from lapsewise.sources.live_table import BatchMark

BatchHandler = Callable[[DataFrame, BatchMark], None]

# Customer state grows with the customer base and never expires, so store it off-heap in RocksDB.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200


def start_job(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str,
    every: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler`` with a token stable across replays.

    ``settings`` are defaults for this job; values already set on the session take precedence.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        handler(
            batch,
            BatchMark(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session configuration when it starts.
    with session_defaults(
        spark,
        {**_STATE_STORE_SETTINGS, **_get_partition_settings(spark), **(settings or {})},
    ):
        return writer.start()


def await_job(query: StreamingQuery) -> None:
    """Wait for the query to terminate, propagating any failure, and always stop it."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse by multiple sinks, and unpersist it on exit."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def _get_partition_settings(spark: SparkSession) -> dict[str, str]:
    """Use one shuffle partition per core, as state is never coalesced; add headroom on clusters."""
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return {
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions))
    }
