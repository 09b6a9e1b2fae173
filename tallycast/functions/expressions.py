"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in an array lambda."""
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` so that Spark can't inline it into downstream filters and expressions.

    Predicate pushdown would duplicate the whole expression for every reference to the column,
    parsing the same text repeatedly. Only one such column is allowed per ``select``.
    """
    return explode(array(value))


def array_literal(items: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike with ``F.lit``, all items are sent in one JVM call regardless of length."""
    items_json = json.dumps([str(item) for item in items])
    return from_json(lit(items_json), "array<string>").cast(f"array<{element_type}>")
