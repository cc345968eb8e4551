"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marginwise.plans import (
    dashboard,
    inventory,
    performance,
    pricing,
    quality,
    streams,
    summary,
    vendors,
)

_QUERY_MODULES = (
    summary,
    dashboard,
    performance,
    pricing,
    inventory,
    vendors,
    quality,
    streams,
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
