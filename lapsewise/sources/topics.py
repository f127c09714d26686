"""Keyed message topics, backed by a Parquet directory or by Kafka.

Both backends return rows of ``message_id``, ``received_at``, ``message_key`` and ``payload``. Both
publish rows of ``key``, ``body`` and ``sequence``: the body is serialized as JSON with explicit
nulls, and messages with the same key are sent in ascending sequence order, nulls last.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    to_json,
)
from pyspark.sql.types import StructType

from lapsewise.runtime.files import Files
from lapsewise.schemas import MESSAGE_SCHEMA

_KAFKA_PARTITION_BITS = 16

# Process a backlog in micro-batches of about this size, so a failure reprocesses only one batch.
_BYTES_PER_BATCH = 64 * 2**30
_MESSAGES_PER_BATCH = 500_000_000

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only Parquet directory, with ``message_id`` as the offset."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_folder(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def publish(self, messages: DataFrame) -> int:
        """Append the messages and return the number written.

        Range partitioning lets a hot key span consecutive files. The source partition id breaks
        ties, so even duplicates of a single message do not cause skew.
        """
        spark = messages.sparkSession
        start_offset = self._next_position(spark)
        sorted_messages = messages.withColumn("origin", spark_partition_id()).orderBy(
            "key", asc_nulls_last("sequence"), "origin"
        )
        records = sorted_messages.select(
            (monotonically_increasing_id() + start_offset).alias("message_id"),
            current_timestamp().alias("received_at"),
            *_serialize_key_and_body("message_key", "payload"),
        )
        records.write.mode("append").parquet(self.path)
        return self.read(spark).filter(col("message_id") >= start_offset).count()

    def _next_position(self, spark: SparkSession) -> int:
        if not Files(spark).exists(self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("message_id") + 1, lit(0))).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str = "orders"
    messages_per_batch: int = _MESSAGES_PER_BATCH

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._subscription())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def publish(self, messages: DataFrame) -> int:
        """Publish the messages and return the number sent."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka(messages).write.format("kafka").options(**options).save()
        return messages.count()

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(address: str) -> Topic:
    """Return a Kafka topic for ``kafka://SERVERS/NAME``, or a folder topic for any other path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name) if name else KafkaTopic(servers)


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a directory's existing and new Parquet files in size-limited micro-batches."""
    if files_per_batch:
        return file_stream(spark, path, schema, maxFilesPerTrigger=files_per_batch)
    return file_stream(spark, path, schema, maxBytesPerTrigger=_BYTES_PER_BATCH)


def file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream a Parquet file or directory, including all files regardless of modification time."""
    if Files(spark).is_file(path):
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
        .parquet(path)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, packing the partition and offset into a unique id."""
    return records.select(
        (shiftleft("offset", _KAFKA_PARTITION_BITS) + col("partition")).alias(
            "message_id"
        ),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("message_key"),
        col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Per-key ordering requires a single producer per key."""
    return (
        messages.repartition("key")
        .sortWithinPartitions("key", asc_nulls_last("sequence"))
        .select(*_serialize_key_and_body("key", "value"))
    )


def _serialize_key_and_body(key_alias: str, body_alias: str) -> list[Column]:
    body = to_json("body", {"ignoreNullFields": "false"})
    return [
        col("key").cast("string").alias(key_alias),
        body.cast("binary").alias(body_alias),
    ]
