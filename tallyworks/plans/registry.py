"""Finding queries by name, such as `retail.revenue_rank`."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

DOMAINS = ("retail", "wine", "ticks", "weblogs", "policies")

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each domain's `queries` module, keyed by qualified name."""
    return {
        f"{domain}.{name}": query
        for domain in DOMAINS
        for name, query in get_public_functions(
            importlib.import_module(f"tallyworks.plans.{domain}.queries")
        ).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]
