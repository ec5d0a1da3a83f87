"""Query registry. Each query takes a session and a folder of exports and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("sources", "language", "plans", "audits", "analytics", "models", "streaming")


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module, keyed by name."""
    module = import_module(f"recallhouse.{area}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
