"""Discover the built-in queries by name.

A query is a function that takes a session and a shop's data directory, ``(spark, data_dir)``, and returns
a DataFrame. Each is defined at the end of its module, below the DataFrame transformations it calls.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans",
    "jobs",
    "audits",
    "history",
    "analytics",
    "baskets",
    "estimates",
    "models",
    "streaming",
)


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            queries.update(
                (name, function) for name, function in functions if _is_query(function)
            )
    return queries


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
