"""Registry for looking up queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardwright import queries


def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions defined in this package whose first two parameters are ``(spark, data_dir)``."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


QUERIES = _discover_queries()


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
