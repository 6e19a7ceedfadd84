"""Discovery of the named queries that can be run on a snapshot folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "models",
    "quality",
    "plans",
    "streaming",
    "analytics",
    "learning",
)


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions in a package's `queries` module that take `(spark, folder)`."""
    module = import_module(f"quotemill.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
