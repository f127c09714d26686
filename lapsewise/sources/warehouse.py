"""The warehouse: four layers of Parquet tables under one root directory.

``raw``, ``mart`` and ``ml`` are derived from the source files and overwritten on every build.
``stream`` accumulates data from the order topic and is preserved across rebuilds. Alongside these
layers, ``models`` holds the saved models and ``reports`` holds human-readable job output.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.functions.rules import STATE_AGGREGATIONS
from lapsewise.runtime.scratch import create_scratch_dir
from lapsewise.runtime.session import clone_session
from lapsewise.schemas import RAW_TABLES
from lapsewise.sources.live_table import LiveTable, TableSpec
from lapsewise.sources.model_store import ModelStore

RAW = "raw"
MART = "mart"
STREAM = "stream"
ML = "ml"
REPORTS = "reports"

CHURN_DATASET = "churn_dataset"

_CODEC = "zstd"
_RAW_SCHEMAS = {table.name: table.schema for table in RAW_TABLES}
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

CUSTOMER_STATE = TableSpec(
    "client_features",
    "user_id bigint, nb_commandes bigint, derniere_order_number bigint, "
    "somme_jours decimal(28,6), nb_intervalles bigint, derniere_maj timestamp",
    keys=("user_id",),
    combine=STATE_AGGREGATIONS,
)
DEAD_LETTERS = TableSpec(
    "evenements_invalides",
    "id bigint, recu_le timestamp, raison string, contenu string",
)
SEGMENT_SUMMARY = TableSpec(
    "cadence_resume", "calcule_le timestamp, segment string, nb_clients bigint"
)


class Warehouse:
    """Reads and writes the tables under ``root``, laid out as ``root/LAYER/TABLE``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._live_tables: dict[str, LiveTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a Parquet table. Raw tables use their declared schema, without lineage columns."""
        reader = (
            self.spark.read.schema(_RAW_SCHEMAS[name])
            if layer == RAW
            else self.spark.read
        )
        return reader.parquet(self.path(layer, name))

    def read_for_counts(self, layer: str, name: str, stored_df: DataFrame) -> DataFrame:
        """Read a newly overwritten table with aggregate pushdown, to count from Parquet footers.

        Pushdown resolves columns by position, so every file must match the ``stored_df`` schema.
        Tables with string columns use a normal scan, as Parquet omits statistics for long values.
        """
        if any(dtype == "string" for _, dtype in stored_df.dtypes):
            return stored_df
        reader = clone_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS).read
        return reader.schema(stored_df.schema).parquet(self.path(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet table with ``df`` and return the stored table."""
        path = self.path(layer, name)
        df.write.mode("overwrite").parquet(path, compression=_CODEC)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append ``df`` to a plain Parquet table."""
        df.write.mode("append").parquet(self.path(layer, name), compression=_CODEC)

    def live(self, spec: TableSpec) -> LiveTable:
        """Return the stream-layer table for ``spec``."""
        if spec.name not in self._live_tables:
            self._live_tables[spec.name] = LiveTable(
                self.spark, self.path(STREAM, spec.name), spec
            )
        return self._live_tables[spec.name]

    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.path(STREAM, "_checkpoints", job_name)
