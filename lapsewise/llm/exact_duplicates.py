"""Exact deduplication as a stateful stream over an append-only directory of Parquet files.

Two streaming queries run in sequence. The first logs each new row's id, digest and locator (its
file and position in that file). The second aggregates the log into RocksDB state that never
expires. For each digest, the state holds the row to keep, the row count and the locator of the
first-seen row (the ``witness`` column). Texts are never stored in the state. When a row matches an
existing digest, its text and the first-seen text are fetched by locator and compared byte for byte,
so a hash collision is never treated as a duplicate.

The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    desc,
    first,
    lit,
    raise_error,
    sha2,
    stack,
    struct,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from lapsewise.llm import corpus
from lapsewise.llm.locators import LOCATOR, fetch_rows, locator
from lapsewise.operators.skew import salt, salted_join
from lapsewise.runtime.files import Files
from lapsewise.runtime.literals import literal_table
from lapsewise.runtime.scratch import materialize, working_folder
from lapsewise.sources.topics import file_stream
from lapsewise.streaming.runner import await_job, start_job

_INPUT_SCHEMA = f"digest binary, doc_id long, text_sha256 string, locator {LOCATOR}, seen_at timestamp"
_INDEX_ENTRY_SCHEMA = (
    f"digest binary, keeper struct<doc_id: long, locator: {LOCATOR}>, copies long, "
    f"witness {LOCATOR}"
)
_COLLISION_SCHEMA = f"digest binary, locator {LOCATOR}, content string"

# A run ends after one batch, so its state stores need not stay open on the executors.
_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class CopyIndex:
    """Incremental index of the exact duplicates in ``source``, persisted in ``folder``.

    ``source`` is a Parquet file or an append-only directory. Texts are duplicates if they are
    identical after ``normalise``, with null treated as empty. The state is keyed by the first
    ``digest_bytes`` of their SHA-256; a shorter digest shrinks the state without affecting results.
    A folder must always use the same source and settings, and supports one writer at a time.
    """

    spark: SparkSession
    source: str
    folder: str
    normalise: Callable[[Column], Column] = corpus.ascii_lower
    digest_bytes: int = 16

    def update(self) -> "CopyIndex":
        """Ingest the files added since the last update, or resume an interrupted update."""
        self._log_arrivals()
        input_df = file_stream(self.spark, self._path("arrivals"), _INPUT_SCHEMA)
        entries_df = input_df.groupBy("digest").agg(
            *_duplicate_group_aggregates(),
            F.min(struct("seen_at", "locator"))["locator"].alias("witness"),
        )
        updates_df = entries_df.unionByName(
            input_df.select("digest", "locator"), allowMissingColumns=True
        )
        await_job(
            start_job(
                updates_df,
                self._path("state"),
                self._record,
                "update",
                None,
                _STATE_SETTINGS,
            )
        )
        return self

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every row ingested so far.

        The columns are ``doc_id``, ``keep_id`` (the id of the retained row), ``group_size``,
        ``kept``, ``text_sha256`` (of the normalised text) and ``locator``. Exactly one row per
        group is kept: the one with the largest id (nulls sort lowest), with ties going to the last
        row in storage order. Fully repeated rows therefore count as duplicates too. Texts of any
        length are compared in full, other columns are not read, and an empty source gives no rows.
        """
        collisions_df = self._read("collisions", _COLLISION_SCHEMA).distinct()
        input_df = self._read("arrivals", _INPUT_SCHEMA).join(
            collisions_df, ["digest", "locator"], "left"
        )
        input_df = input_df.withColumn("variant", struct("content"))
        colliding_digests_df = collisions_df.select("digest").distinct()

        # Entry values never decrease, so the maximum is the latest version.
        entries_df = (
            self._read("entries", _INDEX_ENTRY_SCHEMA)
            .groupBy("digest")
            .agg(F.max("keeper").alias("keeper"), F.max("copies").alias("copies"))
            .withColumn("variant", struct(lit(None).cast("string").alias("content")))
        )
        by_variant = input_df.join(colliding_digests_df, "digest").groupBy(
            "digest", "variant"
        )
        recounted_df = by_variant.agg(*_duplicate_group_aggregates())
        groups_df = entries_df.join(
            colliding_digests_df, "digest", "left_anti"
        ).unionByName(recounted_df)
        return salted_join(
            input_df, groups_df, ["digest", "variant"], ["locator"]
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (col("keeper.locator") == col("locator")).alias("kept"),
            "text_sha256",
            "locator",
        )

    def _log_arrivals(self) -> None:
        source_df = file_stream(self.spark, self.source, self._source_columns())
        hashed_df = source_df.select(
            corpus.doc_id(),
            sha2(self.normalise(corpus.text()), 256).alias("text_sha256"),
            locator(),
            current_timestamp().alias("seen_at"),
        ).withColumn(
            "digest", unhex(substring("text_sha256", 1, 2 * self.digest_bytes))
        )
        writer = hashed_df.writeStream.option(
            "checkpointLocation", self._path("progress")
        )
        await_job(
            writer.trigger(availableNow=True).start(self._path("arrivals"), "parquet")
        )

    def _record(self, batch_df: DataFrame, _batch_marker) -> None:
        """Write a micro-batch's entries and collisions. A replay only re-appends the same rows."""
        with working_folder(self.spark) as temp_dir:
            updates_df = self._stored(batch_df, f"{temp_dir}/news")
            entries_df = updates_df.filter(col("copies").isNotNull()).drop("locator")
            input_df = updates_df.filter(col("copies").isNull()).select(
                "digest", "locator"
            )
            to_verify_df = self._stored(
                _find_rows_to_verify(input_df, entries_df), f"{temp_dir}/wanted"
            )
            collisions_df = self._differing(to_verify_df, f"{temp_dir}/texts")
            collisions_df.write.mode("append").parquet(self._path("collisions"))
            entries_df.write.mode("append").parquet(self._path("entries"))

    def _stored(self, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` and read it back in this session, so the join planner knows its size."""
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _differing(self, to_verify_df: DataFrame, path: str) -> DataFrame:
        """Return rows that differ from their digest's first-seen text, staging texts in ``path``."""
        source_df = self.spark.read.schema(self._source_columns()).parquet(self.source)
        texts_df = fetch_rows(source_df, to_verify_df, path).select(
            "locator", corpus.text()
        )
        missing_row_error = raise_error(
            concat(lit("rows were taken out of "), "locator.file")
        )
        digest_window = Window.partitionBy("digest", "salt").orderBy(desc("is_witness"))
        return (
            to_verify_df.join(texts_df, "locator", "left")
            .withColumn("content", self.normalise(coalesce("text", missing_row_error)))
            .withColumn("expected", first("content").over(digest_window))
            .filter(col("content") != col("expected"))
            .select("digest", "locator", "content")
        )

    def _source_columns(self) -> StructType:
        return self.spark.read.parquet(self.source).select("doc_id", "text").schema

    def _read(self, table: str, schema: str) -> DataFrame:
        if Files(self.spark).exists(self._path(table)):
            return self.spark.read.schema(schema).parquet(self._path(table))
        return literal_table(self.spark, [], schema)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def drop_exact_duplicates(
    docs_df: DataFrame, normalise: Callable[[Column], Column] = corpus.ascii_lower
) -> DataFrame:
    """Deduplicate any DataFrame with ``CopyIndex``, preserving all columns.

    The streaming source needs files, so the texts are first staged in a temporary directory. It is
    deleted, along with the state, once the results are materialised.
    """
    spark = docs_df.sparkSession
    with working_folder(spark) as temp_dir:
        texts_df = docs_df.select(
            corpus.doc_id(), "text", corpus.row_key().alias("row_key")
        )
        texts_df.write.parquet(f"{temp_dir}/texts", compression="zstd")
        results_df = (
            CopyIndex(spark, f"{temp_dir}/texts", temp_dir, normalise)
            .update()
            .verdicts()
        )
        keys_df = spark.read.parquet(f"{temp_dir}/texts").select("row_key", locator())
        retained_keys_df = materialize(
            keys_df.join(results_df.filter("kept"), "locator").select("row_key")
        )
    return corpus.select_rows_by_key(docs_df, retained_keys_df)


def _duplicate_group_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("copies"),
    ]


def _find_rows_to_verify(input_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return locators of new rows with a known digest, plus its first-seen row once per salt."""
    repeated_digests_df = entries_df.filter(col("copies") > 1).select(
        "digest", "witness"
    )
    matches_df = salted_join(
        input_df, repeated_digests_df, ["digest"], ["locator"]
    ).filter("locator != witness")
    stacked = stack(lit(2), "locator", lit(False), "witness", lit(True))
    columns = (
        "digest",
        salt(matches_df, "locator").alias("salt"),
        stacked.alias("locator", "is_witness"),
    )
    return matches_df.select(*columns).distinct()
