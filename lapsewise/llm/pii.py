"""Format-preserving pseudonymisation of personally identifiable information (PII).

Card, account, social security and phone numbers, IPv4 addresses, dates and email local parts are
validated, then mapped to a valid value of the same format by a keyed permutation. Equal values get
the same pseudonym in every document regardless of punctuation, distinct values never collide, and
anyone with the key can reverse the mapping. No lookup table or shuffle is required.

Dates that match none of the fixed layouts, such as 3/5/1990 or 25-12-1990, keep their field widths
and order. They map consistently with each other, but not with the same date in a fixed layout.

Pseudonymisation is not anonymisation: it reveals which documents mention the same value, and as
with any random permutation, about one value per format maps to itself.

The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    raise_error,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from lapsewise.llm.feistel import bind, permute
from lapsewise.llm.pii_formats import FORMATS, PiiFormat, interleave
from lapsewise.operators.skew import unique_column_name

# Do not match inside a longer word or dotted number, but allow a time suffix after a date.
_LEFT_BOUNDARY = r"(?<!\w)(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?!\w|\.\d))"
_PREFILTER_PATTERN = "[0-9@]"


def pseudonymise(
    docs: DataFrame, key: Column | str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and list them in a ``pseudonyms`` column.

    The array holds each pseudonym's ``kind`` and ``value`` in text order, and overwrites any column
    of the same name. Each text is scanned in full, left to right, for non-overlapping matches.
    Matches that fail validation and all other text are unchanged. Null text stays null and gets an
    empty array. Duplicate rows produce identical output, and empty input produces empty output.

    A key passed as a string is visible in Spark's query plans. To avoid exposing it, pass a
    non-null column containing the key.
    """
    return _replace_pii(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: Column | str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same key and formats."""
    return _replace_pii(docs, key, formats, inverse=True).drop("pseudonyms")


def _replace_pii(
    docs: DataFrame, key: Column | str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not isinstance(key, Column) and not key:
        raise ValueError("pseudonyms need a key")
    secret_key = coalesce(lit(key), raise_error("pseudonyms need a key"))
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"
    text = col("text")

    def build_result(new_text: Column, values: Column) -> Column:
        pseudonyms = F.filter(values, lambda value: value["kind"].isNotNull())
        return struct(new_text.alias("text"), pseudonyms.alias("pseudonyms"))

    matches = regexp_extract_all(text, lit(pattern), 0)
    rewritten = bind(
        transform(
            matches,
            lambda match: _build_replacement(match, secret_key, formats, inverse),
        ),
        lambda values: when(
            size(values) > 0,
            build_result(interleave(split(text, pattern), values["value"]), values),
        ),
    )
    unchanged = build_result(
        text, array().cast("array<struct<kind: string, value: string>>")
    )
    tmp_col = unique_column_name(docs, "outcome")
    return (
        docs.withColumn(
            tmp_col,
            coalesce(when(text.rlike(_PREFILTER_PATTERN), rewritten), unchanged),
        )
        .withColumns({field: col(tmp_col)[field] for field in ("text", "pseudonyms")})
        .drop(tmp_col)
    )


def _build_replacement(
    match: Column, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's ``kind`` and new ``value``, or a null kind and the match if invalid."""

    def parse_match(index: int, fmt: PiiFormat) -> Column:
        format_fields = lit(index).alias("format"), lit(fmt.kind).alias("kind")
        return bind(
            when(match.rlike(f"^(?:{fmt.pattern})$"), fmt.read(match)),
            lambda parts: when(
                parts.isNotNull(), struct(*format_fields, parts.alias("parts"))
            ),
        )

    def replace_match(parsed: Column) -> Column:
        def format_symbols(symbols: Column) -> Column:
            branches = [
                when(parsed["format"] == index, fmt.write(match, symbols))
                for index, fmt in enumerate(formats)
            ]
            return coalesce(*branches)

        parts, kind = parsed["parts"], parsed["kind"]
        value = bind(
            permute(parts["symbols"], parts["radices"], key, kind, inverse),
            format_symbols,
        )
        value = when(parsed.isNotNull(), value).otherwise(match)
        return struct(kind.alias("kind"), value.alias("value"))

    return bind(
        coalesce(*[parse_match(*entry) for entry in enumerate(formats)]), replace_match
    )
