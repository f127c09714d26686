"""Common output format for row-level validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline_outer, struct, when


def with_validation_result(
    df: DataFrame,
    keep_cols: list[str],
    error_col: str,
    error: Column,
    fields: dict[str, Column],
) -> DataFrame:
    """Select ``keep_cols``, ``error`` as ``error_col``, and ``fields`` (null for invalid rows).

    The result goes through a single-row generator to block predicate pushdown. Otherwise, Spark
    would inline the parsing into every filter on the result and parse each row many times.
    """
    is_valid = col(error_col).isNull()
    result = struct(
        error_col, *[when(is_valid, value).alias(key) for key, value in fields.items()]
    )
    return df.withColumn(error_col, error).select(
        *keep_cols, inline_outer(array(result))
    )
