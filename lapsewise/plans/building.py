"""Warehouse build jobs: load raw tables from CSV, then build the mart, stream and ml layers."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapsewise.operators.audits import key_violations, table_sizes
from lapsewise.operators.deliveries import (
    LINEAGE_COLUMNS,
    summarise_file_validation,
    parse_records,
    select_valid_rows,
)
from lapsewise.operators.features import build_labelled_features
from lapsewise.operators.purchases import get_top_products
from lapsewise.operators.star import FACT_TABLE, PRODUCT_DIMENSION, build_star_schema
from lapsewise.plans.facts import extend_facts, note_sources
from lapsewise.plans.naming import open_warehouse
from lapsewise.runtime.concurrency import run_concurrently
from lapsewise.runtime.files import Files, OwnFolder
from lapsewise.runtime.scratch import working_folder
from lapsewise.schemas import ORDERS, RAW_TABLES, RawTable
from lapsewise.sources.csv_files import load_csv
from lapsewise.sources.warehouse import (
    CHURN_DATASET,
    CUSTOMER_STATE,
    DEAD_LETTERS,
    MART,
    ML,
    RAW,
    REPORTS,
    STREAM,
    Warehouse,
)

log = logging.getLogger(__name__)


def load_deliveries(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw tables with the valid delivered files and return a per-file report."""
    return _load_valid_files(records, warehouse, partial(_replace_raw, warehouse))


def add_deliveries(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append valid files to the raw tables, update derived layers and return a per-file report.

    Lineage columns identify each stored row's source record, and only records missing from a table
    are appended. This makes the load idempotent, wherever an earlier run stopped.
    """

    def append_new_rows(table: RawTable, rows: DataFrame) -> None:
        new_rows = rows.join(
            read_delivered_rows(warehouse, table), list(LINEAGE_COLUMNS), "left_anti"
        )
        warehouse.append(RAW, table.name, new_rows)

    file_report = _load_valid_files(records, warehouse, append_new_rows)
    raw = {table.name: warehouse.read(RAW, table.name) for table in RAW_TABLES}
    derive_layers(raw, warehouse, keep_facts=True)
    return file_report


def read_delivered_rows(warehouse: Warehouse, table: RawTable) -> DataFrame:
    """Read the rows of a raw table that came from deliveries, including lineage columns."""
    schema = ", ".join(
        [table.schema, *[f"{name} {dtype}" for name, dtype in LINEAGE_COLUMNS.items()]]
    )
    stored = warehouse.spark.read.schema(schema).parquet(
        warehouse.path(RAW, table.name)
    )
    return stored.filter(col("delivery_id").isNotNull())


def load_csv_folder(folder: str, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the raw tables with the six CSV files in a folder.

    All six are read and validated first, so a bad record fails the load without changing any table.
    The data is staged next to the tables and then moved into place to avoid a second write.
    """
    spark = warehouse.spark
    fs = Files(warehouse.spark)
    staging = fs.new_folder(warehouse.root, "_loading")

    def write_attempt(
        table: RawTable, rows: DataFrame
    ) -> tuple[RawTable, OwnFolder, DataFrame]:
        # Use one folder per attempt, since tasks from an abandoned attempt may still be writing.
        attempt_dir = fs.new_folder(staging.path, "attempt")
        return (
            table,
            attempt_dir,
            _replace_raw(Warehouse(spark, attempt_dir.path), table, rows),
        )

    def stage(table: RawTable) -> tuple[RawTable, OwnFolder, DataFrame]:
        return load_csv(spark, folder, table, partial(write_attempt, table))

    def publish(table: RawTable, attempt_dir: OwnFolder, rows: DataFrame) -> DataFrame:
        _replace_raw(warehouse, table, rows.limit(0))
        fs.move_data_files(
            attempt_dir, f"{RAW}/{table.name}", warehouse.path(RAW, table.name)
        )
        spark.catalog.refreshByPath(warehouse.path(RAW, table.name))
        return warehouse.read(RAW, table.name)

    try:
        staged = run_concurrently(
            spark, [partial(stage, table) for table in RAW_TABLES]
        )
        published = run_concurrently(
            spark, [partial(publish, *args) for args in staged]
        )
    finally:
        staging.remove()
    return {table.name: rows for table, rows in zip(RAW_TABLES, published)}


def build_mart(
    raw: Mapping[str, DataFrame], warehouse: Warehouse, keep_facts: bool = False
) -> dict[str, DataFrame]:
    """Overwrite the star schema. Dimension key violations are reported but do not fail the build.

    With ``keep_facts``, the fact table is updated incrementally if it is only missing rows from new
    raw files.
    """
    tables = build_star_schema(raw)
    extended_tables = {}
    if keep_facts and (facts := extend_facts(raw, warehouse)) is not None:
        extended_tables[FACT_TABLE] = facts
        del tables[FACT_TABLE]
    mart = write_layer(warehouse, MART, tables) | extended_tables
    violations = warehouse.replace(REPORTS, "key_violations", key_violations(mart))
    for table, problem, count in (
        violations.groupBy("table_name", "problem").count().collect()
    ):
        log.warning("%s: %d key value(s) with problem %s", table, count, problem)
    return mart


def build_sanity_report(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Return the top ten products and the fact table row count as a quick check of a build."""
    facts = mart[FACT_TABLE]
    row_count = facts.agg(F.count("*")).scalar()
    return get_top_products(facts, mart[PRODUCT_DIMENSION]).withColumn(
        "lignes_table_de_faits", row_count
    )


def prepare_stream_layer(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create the customer state and dead-letter tables if they do not exist, and return them."""
    tables = {
        spec.name: warehouse.live(spec) for spec in (CUSTOMER_STATE, DEAD_LETTERS)
    }
    for table in tables.values():
        table.create_if_absent()
    return {name: table.read() for name, table in tables.items()}


def build_churn_dataset(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the churn dataset in the ml layer and return the stored table."""
    return warehouse.replace(ML, CHURN_DATASET, build_labelled_features(orders))


def rebuild(csv_folder: str, warehouse: Warehouse) -> DataFrame:
    """Build all four layers from CSV files, register their tables for SQL and return their sizes.

    Each step overwrites its tables or leaves them unchanged, so an interrupted build can be rerun.
    """
    sizes = derive_layers(
        load_csv_folder(csv_folder, warehouse), warehouse, all_new=True
    )
    open_warehouse(warehouse.spark, warehouse.root)
    return sizes


def derive_layers(
    raw: Mapping[str, DataFrame],
    warehouse: Warehouse,
    keep_facts: bool = False,
    all_new: bool = False,
) -> DataFrame:
    """Build the mart, stream and ml layers from stored raw tables; return each table's size.

    ``all_new`` means the raw tables were also just overwritten, so no file has delivery lineage
    columns. The sizes of plain Parquet tables can then be read from their file footers.
    """
    mart = build_mart(raw, warehouse, keep_facts)
    note_sources(raw, mart[FACT_TABLE], warehouse)
    layers = {
        RAW: raw,
        MART: mart,
        STREAM: prepare_stream_layer(warehouse),
        ML: {CHURN_DATASET: build_churn_dataset(raw[ORDERS.name], warehouse)},
    }
    tables = {
        (layer, name): rows for layer in layers for name, rows in layers[layer].items()
    }
    if all_new:
        parquet_tables = {key: rows for key, rows in tables.items() if key[0] != STREAM}
        tables |= {
            key: warehouse.read_for_counts(*key, rows)
            for key, rows in parquet_tables.items()
        }
    return table_sizes(tables)


def write_layer(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the given tables of a layer concurrently and return the stored tables."""
    writes = [
        partial(warehouse.replace, layer, name, rows) for name, rows in tables.items()
    ]
    return dict(zip(tables, run_concurrently(warehouse.spark, writes)))


def _replace_raw(warehouse: Warehouse, table: RawTable, rows: DataFrame) -> DataFrame:
    return warehouse.replace(RAW, table.name, rows)


def _load_valid_files(
    records: DataFrame,
    warehouse: Warehouse,
    write_table: Callable[[RawTable, DataFrame], object],
) -> DataFrame:
    """Load valid files with ``write_table`` and return the per-file validation report.

    Records are parsed once and staged, partitioned by file name, for both validation and loading.
    """
    spark, parsed = warehouse.spark, parse_records(records)
    with working_folder(spark) as staging:
        parsed.write.partitionBy("file_name").mode("append").parquet(staging)
        parsed = spark.read.schema(parsed.schema).parquet(staging)
        file_report = warehouse.replace(
            REPORTS, "delivered_files", summarise_file_validation(parsed)
        )
        valid_dfs = [
            select_valid_rows(parsed, table, file_report).drop("record_id")
            for table in RAW_TABLES
        ]
        run_concurrently(
            spark, [partial(write_table, *args) for args in zip(RAW_TABLES, valid_dfs)]
        )
    return file_report
