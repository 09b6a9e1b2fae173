"""Functions on a complete time series, stored as an array in chronological order.

A series has at most one element per date, so it stays small regardless of table size. Sums, fills
and differences over these arrays need neither a shuffle nor a sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    nullifzero,
    reverse,
    shiftright,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from tallycast.functions.expressions import bind_once

# A mean this small, relative to the largest absolute value, is floating-point noise.
_CANCELLATION_TOLERANCE = 1e-14


def drop_nulls(values: Column) -> Column:
    """Remove null elements."""
    return array_compact(values)


def last(values: Column) -> Column:
    """Return the last element, which may be null."""
    return try_element_at(values, lit(-1))


def tail(values: Column, size: Column | int) -> Column:
    """Return the last ``size`` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(values), 1, size))


def total(values: Column) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return aggregate(values, lit(0.0), lambda acc, value: coalesce(acc + value, acc))


def mean(values: Column) -> Column:
    """Return the mean of the non-null values. Values that cancel out give exactly 0, even after scaling."""

    def compute_mean(non_null_values: Column) -> Column:
        max_abs = greatest(array_max(non_null_values), -array_min(non_null_values))
        average = try_divide(total(non_null_values), F.size(non_null_values))
        return bind_once(
            average,
            lambda value: when(
                F.abs(value) <= max_abs * _CANCELLATION_TOLERANCE, 0.0
            ).otherwise(value),
        )

    return bind_once(drop_nulls(values), compute_mean)


def median(values: Column) -> Column:
    """Return the median of the non-null values, averaging the middle two for an even count."""

    def compute_median(sorted_values: Column) -> Column:
        count = F.size(sorted_values)
        return (
            get(sorted_values, shiftright(count - 1, 1))
            + get(sorted_values, shiftright(count, 1))
        ) / 2

    return bind_once(sort_array(drop_nulls(values)), compute_median)


def zero_filled(values: Column) -> Column:
    """Replace null elements with 0."""
    return transform(values, lambda value: coalesce(value, lit(0)))


def forward_filled(values: Column) -> Column:
    """Forward-fill nulls with the last non-null value. Leading nulls become 0."""

    def fill_forward(elements: Column) -> Column:
        def expand_runs(starts: Column) -> Column:
            ends = array_append(F.slice(starts, 2, F.size(starts)), F.size(elements))
            return zip_with(
                starts,
                ends,
                lambda start, end: array_repeat(elements[start], end - start),
            )

        non_null_indices = drop_nulls(
            transform(elements, lambda value, index: when(value.isNotNull(), index))
        )
        return F.slice(
            flatten(bind_once(non_null_indices, expand_runs)), 2, F.size(elements)
        )

    return bind_once(concat(array(lit(0)), values), fill_forward)


def map_indices(values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Evaluate ``func(values, index)`` at every index, e.g. with a function from ``functions.windows``."""
    return bind_once(
        values,
        lambda elements: transform(elements, lambda _, index: func(elements, index)),
    )


def difference(values: Column) -> Column:
    """Return the differences between consecutive elements. The first result is null."""
    return bind_once(
        values,
        lambda elements: transform(
            elements, lambda value, index: value - get(elements, index - 1)
        ),
    )


def running_total(values: Column, start: Column) -> Column:
    """Invert ``difference`` with a running total from ``start`` (0 if null). Null elements stay null."""

    def accumulate(elements: Column) -> Column:
        sums = transform(
            elements,
            lambda value, index: when(
                value.isNotNull(), total(F.slice(elements, 1, index + 1))
            ),
        )
        return F.slice(sums, 2, F.size(elements))

    return bind_once(concat(array(start), values), accumulate)


def first_above(values: Column, threshold: float) -> Column:
    """Return the zero-based index of the first value above ``threshold``, or null if there is none."""
    position = array_position(transform(values, lambda value: value > threshold), True)
    return (nullifzero(position) - 1).cast("int")
