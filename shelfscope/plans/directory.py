"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfscope.plans import (
    catalog,
    graph,
    loading,
    models,
    quality,
    reports,
    representations,
    reviews,
    streams,
)

_MODULES = (
    reports,
    loading,
    reviews,
    quality,
    catalog,
    graph,
    representations,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
        if not name.startswith("_")
    }
