"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import (
    activity,
    authors,
    coverage,
    mining,
    models,
    network,
    pages,
    prices,
    refresh,
    sentiment,
    store,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return discover_queries(
        activity,
        authors,
        coverage,
        mining,
        models,
        network,
        pages,
        prices,
        refresh,
        sentiment,
        store,
        studies,
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
