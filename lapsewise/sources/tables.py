"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.schemas import (
    MESSAGE_SCHEMA,
    ORDERS,
    RAW_TABLES,
    REQUEST_SCHEMA,
    RawTable,
)
from lapsewise.sources.topics import stream_folder


def input_name(table: RawTable) -> str:
    """Return the name of a raw-layer table in the data directory."""
    return "raw_orders" if table is ORDERS else table.name


INPUT_SCHEMAS = {
    **{input_name(table): table.schema for table in RAW_TABLES},
    "incoming_csv": (
        "record_id bigint, delivery_id bigint, file_name string, line_no int, csv_text string"
    ),
    "order_messages": MESSAGE_SCHEMA,
    "cadence_state": (
        "user_id bigint, nb_commandes bigint, derniere_order_number int, "
        "somme_jours decimal(28,6), nb_intervalles bigint, derniere_maj timestamp"
    ),
    "predict_requests": REQUEST_SCHEMA,
    "past_predictions": (
        "prediction_id bigint, model_version string, user_id bigint, scored_at timestamp, "
        "proba double, outcome int"
    ),
    "training_runs": (
        "run_id bigint, model_id bigint, run_at timestamp, data_source string, "
        "auc_challenger double, metrics_json string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six order history tables, keyed by raw-layer table name."""
    return {
        table.name: read_table(spark, data_dir, input_name(table))
        for table in RAW_TABLES
    }


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, including all existing rows."""
    return stream_folder(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])
