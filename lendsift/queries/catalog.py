"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendsift.queries import (
    approval,
    classification,
    evaluation,
    history,
    ingestion,
    preparation,
    profiling,
    streams,
    vectors,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingestion,
    profiling,
    history,
    preparation,
    vectors,
    classification,
    approval,
    evaluation,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
