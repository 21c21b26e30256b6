"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpuslake.queries import (
    auditing,
    content,
    documents,
    domains,
    estimates,
    housekeeping,
    intake,
    monitoring,
    refining,
    rejects,
    stages,
)

_MODULES = (
    intake,
    refining,
    rejects,
    auditing,
    documents,
    domains,
    monitoring,
    content,
    estimates,
    housekeeping,
    stages,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
