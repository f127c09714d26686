"""Strict, type-preserving JSON parsing using only built-in expressions.

``from_json`` alone cannot validate a message: it ignores trailing text after the first value and
does not distinguish ``7`` from ``"7"``. Two preprocessing steps work around this:

* A space is inserted after every double quote. This is safe in any position, and it marks every
  string, including member names, with a leading space.
* The text is wrapped in an envelope whose keys have no leading space, so the input cannot spoof
  them. The text is exactly one JSON value only if the envelope is intact after parsing.

Members are returned as *tokens*: a string with its leading space, or any other value as JSON text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

_DECIMAL = r"-?(?:[1-9][0-9]*|0)(?:\.[0-9]+)?"
_NUMBER = rf"{_DECIMAL}(?:[eE][+-]?[0-9]+)?"
_MEMBER_NUMBER = rf'(\w"\s*:\s*)({_NUMBER})'
_LONG_DIGITS = 19
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    # The parser's default limits reject valid JSON that is very long or deeply nested.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def is_json(text: Column) -> Column:
    """Check whether the text is valid UTF-8 and exactly one strict JSON value of any type."""
    return _parse(text, "string", lambda value: lit(True)).isNotNull()


def extract_member_tokens(
    text: Column,
    names: Sequence[str],
    expected_keys: Sequence[str],
    all_digits: bool = False,
) -> Column:
    """Extract the named top-level members as a struct of tokens; null unless a single object.

    For duplicate keys, the last value is used. As a fast path, an object with exactly
    ``expected_keys``, in order and with only plain numbers or nulls as values, is split on commas
    instead of being parsed. ``expected_keys`` never affects the result.

    The parser rounds numbers with a fraction or exponent to doubles. With ``all_digits`` they keep
    their original digits, but may be returned as string tokens.
    """
    members_pattern = ", ?".join(
        f'"{name}": ?(?:{_DECIMAL}|null)' for name in expected_keys
    )

    def extract_by_position(name: str) -> Column:
        position = expected_keys.index(name) + 1
        end = ("}", 1) if position == len(expected_keys) else (",", position)
        return ltrim(substring_index(substring_index(text, *end), ":", -1)).alias(name)

    def select_members(value: Column) -> Column:
        return when(
            value.isNotNull(), struct(*[value[f" {n}"].alias(n) for n in names])
        )

    fields = ", ".join(f"` {name}`: string" for name in names)
    json_text = regexp_replace(text, _MEMBER_NUMBER, '$1"$2"') if all_digits else text
    return when(
        text.rlike(rf"\A\{{{members_pattern}\}}\z"),
        struct(*map(extract_by_position, names)),
    ).otherwise(_parse(json_text, f"struct<{fields}>", select_members))


def extract_all_members(text: Column) -> Column:
    """Return an ordered ``(name, token)`` array, keeping duplicate keys; null unless one object."""

    def decode_entry(entry: Column) -> Column:
        name = replace(substr(entry["key"], lit(2)), lit('" '), lit('"'))
        return struct(name.alias("name"), entry["value"].alias("token"))

    return _parse(
        text, "map<string, string>", lambda v: transform(map_entries(v), decode_entry)
    )


def has_value(token: Column) -> Column:
    """Check whether the member is present and not JSON null."""
    return token.isNotNull() & (token != "null")


def as_integer(token: Column) -> Column:
    """Cast a JSON number to bigint; null unless it fits 64 bits and has no fraction or exponent."""
    return when(_is_number(token), token.try_cast("bigint"))


def as_whole_number(token: Column) -> Column:
    """Cast a JSON number in any notation to bigint; null unless it is an exact 64-bit integer.

    A value is an integer if no nonzero digit follows the decimal point after applying the exponent.
    """
    mantissa = regexp_extract(token, r"\A-?([0-9.]+)", 1)
    exponent = zeroifnull(regexp_extract(token, "[eE](.+)", 1).try_cast("double"))
    last_nonzero_pos = length(rtrim(replace(mantissa, lit(".")), lit("0")))
    decimal_pos = length(substring_index(mantissa, ".", 1)) + exponent
    cast_value = token.try_cast(f"decimal({_LONG_DIGITS})").try_cast("bigint")
    int_value = when(last_nonzero_pos == 0, 0).when(
        decimal_pos >= last_nonzero_pos, cast_value
    )
    return coalesce(as_integer(token), when(_is_number(token), int_value))


def as_number(token: Column) -> Column:
    """Cast a JSON number to double; null for any other token."""
    return when(_is_number(token), token.try_cast("double"))


def unquote_number(token: Column) -> Column:
    """Convert a string token containing exactly one JSON number to a number token."""
    is_numeric_string = token.startswith(" ") & token.rlike(rf"\A {_NUMBER}\z")
    return when(is_numeric_string, ltrim(token)).otherwise(token)


def _is_number(token: Column) -> Column:
    """Check for a number: only numbers start with a minus or digit, sorting between "-" and ":"."""
    return token.between("-", ":")


def _parse(
    text: Column, value_type: str, transform_fn: Callable[[Column], Column]
) -> Column:
    """Return ``transform_fn(value)`` if the text is one JSON value of ``value_type``, else null."""
    marked_text = replace(try_validate_utf8(text), lit('"'), lit('" '))
    envelope = concat(lit('{"body":{"values":['), marked_text, lit('],"end":[]}}'))
    schema = f"body map<string, array<{value_type}>>, fault string"

    def unwrap(parsed: Column) -> Column:
        body = parsed["body"]
        is_intact = (
            parsed["fault"].isNull() & (size(body) == 2) & map_contains_key(body, "end")
        )
        return when(
            is_intact & (size(body["values"]) == 1),
            transform_fn(get(body["values"], 0)),
        )

    # Bind the parsed envelope to a lambda variable so repeated references do not parse it again.
    return transform(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), unwrap)[
        0
    ]
