"""Shared corpus helpers: tokenization, text and row keys, and row selection by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_count,
    sha2,
    substring,
    translate,
    unhex,
)

from lapsewise.operators.skew import unique_column_name, top_n_per_group

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = r"[\x20\x09-\x0D]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(value, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def word_count() -> Column:
    return regexp_count(text(), lit(WORD)).cast("long")


def text_key() -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash."""
    return unhex(substring(sha2(text(), 256), 1, 32))


def row_key(text_hash: Column | None = None) -> Column:
    """Build a binary composite key from the text hash and ``doc_id``; null ids compare equal."""
    id_bytes = coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    return concat(text_key() if text_hash is None else text_hash, id_bytes)


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``row_key`` in ``keys_df``.

    Rows that share a key are deduplicated by sorting on their non-text columns, cast to strings.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    sort_cols = [
        column(name).cast("string") for name in docs.columns if name.lower() != "text"
    ]
    deduped_df = top_n_per_group(
        docs.withColumn(key_col, row_key()), [key_col], sort_cols, 1, rank_col
    )
    matched_df = deduped_df.join(
        keys_df.select(col("row_key").alias(key_col)), key_col, "left_semi"
    )
    return matched_df.select(*map(column, docs.columns))
