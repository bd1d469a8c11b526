"""Entry points that run each job and report with default parameters, given a session and an input folder.

`sql/` contains DuckDB reference queries for many of them, which the tests use to verify results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_TOPIC_MODULES = (
    "sources",
    "businesses",
    "buildings",
    "venues",
    "matching",
    "licenses",
    "opening_hours",
    "updates",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's topic modules, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in _TOPIC_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
