"""Validation of scoring requests: JSON objects containing the five model features."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_validate_utf8, when

from lapsewise.functions.strict_json import (
    as_number,
    as_whole_number,
    extract_member_tokens,
    unquote_number,
)
from lapsewise.operators.verdicts import with_validation_result
from lapsewise.schemas import FEATURES

INVALID_BODY = "body"

_INTEGER_FEATURES = ("nb_commandes",)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's first validation error as ``problem``, or its typed features if valid.

    The error is ``body`` or the name of the invalid feature. Numbers may be quoted, must be finite,
    and are not checked for plausibility. Supports both batch and streaming DataFrames.
    """
    body = try_validate_utf8("request_body")
    tokens = col("_tokens")
    parsed = (
        requests.withColumn(
            "_tokens", extract_member_tokens(body, FEATURES, FEATURES, all_digits=True)
        )
        .withColumns({name: unquote_number(tokens[name]) for name in FEATURES})
        .withColumns({name: _parse_feature(name) for name in FEATURES})
    )
    error = when(tokens.isNull(), INVALID_BODY)
    for name in FEATURES:
        error = error.when(col(name).isNull(), name)
    features = {name: col(name) for name in FEATURES}
    return with_validation_result(parsed, requests.columns, "problem", error, features)


def filter_valid_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(col("problem").isNull()).select(
        "request_id", "received_at", *FEATURES
    )


def _parse_feature(name: str) -> Column:
    if name in _INTEGER_FEATURES:
        return as_whole_number(col(name))
    number = as_number(col(name))
    return when(F.abs(number) < math.inf, number)
