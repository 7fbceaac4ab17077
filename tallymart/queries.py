"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "streaming",
    "sources",
    "operators",
    "quality",
    "reports",
    "finance",
    "mining",
)


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"tallymart.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
