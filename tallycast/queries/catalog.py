"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries import (
    backtests,
    forecasts,
    loading,
    panels,
    regions,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, regions, panels, forecasts, backtests, reports, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    return "\n".join(
        f"{name:28} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
