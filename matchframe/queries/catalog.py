"""Discover the predefined queries and look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchframe.queries import (
    estimates,
    features,
    fixtures,
    forecasts,
    ingest,
    models,
    quality,
    reports,
    streams,
    teams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    reports,
    features,
    fixtures,
    models,
    forecasts,
    quality,
    teams,
    estimates,
    updates,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters) == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation is DataFrame
