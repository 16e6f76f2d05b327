"""Discover queries and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from questlens import plans


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return_type = function.__annotations__.get("return")
    return required == ["spark", "data_dir"] and return_type is DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every `(spark, data_dir) -> DataFrame` function in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and _is_query(function):
                queries[name] = function
    return queries
