"""Validate and parse CSV files that were delivered as one row per record.

A file is identified by ``delivery_id`` and ``file_name``. Its first line is a header and is
skipped. One malformed record rejects the whole file, so a table never contains a partial load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, get, size, struct, when

from lapsewise.functions.csv_fields import (
    unquote_field,
    has_type_mismatch,
    split_record,
)
from lapsewise.schemas import RAW_TABLES, RawTable

FILE_KEY = ["delivery_id", "file_name"]

# Within one table, these columns identify the source record of a row.
LINEAGE_COLUMNS = {"delivery_id": "bigint", "line_no": "int"}

_HEADER_LINE = 1


def parse_records(
    records: DataFrame, tables: tuple[RawTable, ...] = RAW_TABLES
) -> DataFrame:
    """Parse the given tables' records into typed values, flagging malformed ones with ``is_bad``.

    The output has one struct column per table. Only the one for the record's table is non-null.
    """
    max_columns = max(len(table.columns) for table in tables)
    fields_df = (
        records.filter(col("file_name").isin([table.file_name for table in tables]))
        .withColumn("fields", split_record(col("csv_text")))
        .withColumns(
            {f"field_{i}": unquote_field(get("fields", i)) for i in range(max_columns)}
        )
    )
    table_filters = [(col("file_name") == table.file_name, table) for table in tables]
    is_bad = coalesce(
        *[when(matches, _is_malformed(table)) for matches, table in table_filters]
    )
    values = [
        when(matches, _cast_fields(table)).alias(table.name)
        for matches, table in table_filters
    ]
    return fields_df.select(
        "record_id", *FILE_KEY, "line_no", is_bad.alias("is_bad"), *values
    )


def summarise_file_validation(parsed_df: DataFrame) -> DataFrame:
    """Return the record count, loaded count and first malformed line of each file."""
    is_record = col("line_no") != _HEADER_LINE
    file_stats = parsed_df.groupBy(*FILE_KEY).agg(
        count_if(is_record).alias("n_records"),
        F.min(when(is_record & col("is_bad"), col("line_no"))).alias("first_bad_line"),
    )
    n_loaded = when(col("first_bad_line").isNull(), col("n_records")).otherwise(0)
    return file_stats.select(
        *FILE_KEY, "n_records", n_loaded.alias("n_loaded"), "first_bad_line"
    )


def select_valid_rows(
    parsed_df: DataFrame, table: RawTable, validation_df: DataFrame
) -> DataFrame:
    """Return a table's typed rows and lineage columns from the files that passed validation."""
    # Rebalancing these few rows adds a shuffle that lets Spark split a join skewed by one huge file.
    rejected_files = (
        validation_df.filter(col("first_bad_line").isNotNull())
        .select(*FILE_KEY)
        .hint("rebalance")
    )
    is_table_record = (col("file_name") == table.file_name) & (
        col("line_no") != _HEADER_LINE
    )
    valid_df = parsed_df.filter(is_table_record).join(
        rejected_files, FILE_KEY, "left_anti"
    )
    return valid_df.select("record_id", *LINEAGE_COLUMNS, f"{table.name}.*")


def validate_files(records: DataFrame) -> DataFrame:
    """Return the validation result for each delivered file."""
    return summarise_file_validation(parse_records(records))


def parse_valid_rows(records: DataFrame, table: RawTable) -> DataFrame:
    """Return the typed rows of a table's valid files, with ``record_id`` and ``delivery_id``."""
    parsed_df = parse_records(records, (table,))
    return select_valid_rows(
        parsed_df, table, summarise_file_validation(parsed_df)
    ).drop("line_no")


def _field_column(index: int) -> Column:
    return col(f"field_{index}")


def _cast_fields(table: RawTable) -> Column:
    columns = enumerate(table.columns.items())
    return struct(
        *[
            _field_column(index).try_cast(dtype).alias(name)
            for index, (name, dtype) in columns
        ]
    )


def _is_malformed(table: RawTable) -> Column:
    is_bad = ~size("fields").eqNullSafe(len(table.columns))
    for index, dtype in enumerate(table.columns.values()):
        if dtype != "string":
            is_bad |= has_type_mismatch(_field_column(index), dtype)
    return is_bad
