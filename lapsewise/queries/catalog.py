"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapsewise.queries import (
    cadence,
    churn,
    loading,
    mart,
    modelling,
    monitoring,
    predictions,
    sales,
    streams,
)

_MODULES = (
    loading,
    mart,
    sales,
    cadence,
    streams,
    churn,
    modelling,
    predictions,
    monitoring,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions in the query modules that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
