"""Discover the built-in queries: public functions whose first two parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "audits", "reports", "models", "steps")


def discover_queries() -> dict[str, Query]:
    """Return all built-in queries keyed by name, in package order."""
    queries = {}
    for package in (import_module(f"fareloom.{name}") for name in _PACKAGES):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return queries
