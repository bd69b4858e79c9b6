"""Predefined queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries never modify the folder: those that run a job use a scratch warehouse seeded from its tables. Each module has
a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_TOPICS = (
    "feed",
    "features",
    "quality",
    "training",
    "evaluation",
    "serving",
    "explanation",
    "streams",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
