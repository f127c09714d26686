"""Strict parsing and type validation of CSV records.

``from_csv`` accepts unclosed quotes and rejects padded numbers, so raw records are split with
these expressions instead. Fields are comma-delimited, double-quoted fields may contain commas and
line breaks, a quote inside them is escaped by doubling, and backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_FIELD_AND_COMMA = r'\G((?:[^,"]++|"[^"]*+")*+),'
_QUOTED_PART = r'"((?:[^"]++|"")*+)"'


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted section."""
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return quote_count % 2 == 1


def split_record(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes; null if a quote is unclosed."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(~record.contains('"'), split(record, ",")).when(
        ~has_unclosed_quote(record), fields
    )


def unquote_field(field: Column) -> Column:
    """Unquote a raw field. An empty field becomes null, or an empty string if it was quoted."""
    unquoted = replace(regexp_replace(field, _QUOTED_PART, "$1"), lit('""'), lit('"'))
    return when(field.contains('"'), unquoted).when(field != "", field)


def has_type_mismatch(text: Column, data_type: str) -> Column:
    """Check whether a non-null field cannot be cast to the given SQL type."""
    return text.isNotNull() & text.try_cast(data_type).isNull()
