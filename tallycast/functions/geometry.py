"""Polygon functions. A polygon is an array of rings, each an array of points (longitude x, latitude y)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    greatest,
    hypot,
    lit,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tallycast.functions.arithmetic import finite
from tallycast.functions.expressions import bind_once
from tallycast.functions.series import last, drop_nulls, total


def on_globe(point: Column) -> Column:
    """Check whether a point has a valid longitude and latitude. Never returns null."""
    return ((F.abs(point["x"]) <= 180) & (F.abs(point["y"]) <= 90)).eqNullSafe(True)


def ring_count(polygon: Column) -> Column:
    return zeroifnull(array_size(polygon))


def point_count(polygon: Column) -> Column:
    return zeroifnull(array_size(flatten(drop_nulls(polygon))))


def geometry_status(polygon: Column) -> Column:
    """Return 'missing' if there are no rings, 'ok' if all are closed with valid coordinates, else 'invalid'."""

    def is_valid_ring(ring: Column) -> Column:
        return (
            (array_size(ring) >= 4)
            & forall(ring, on_globe)
            & (get(ring, 0) == last(ring))
        )

    return (
        when(ring_count(polygon) == 0, "missing")
        .when(forall(polygon, is_valid_ring), "ok")
        .otherwise("invalid")
    )


def ring_segments(ring: Column) -> Column:
    """Return the (``start``, ``end``) pairs of consecutive points. No closing segment is added to an open ring."""
    n_segments = greatest(array_size(ring) - 1, lit(0))
    return arrays_zip(
        F.slice(ring, 1, n_segments).alias("start"),
        F.slice(ring, 2, n_segments).alias("end"),
    )


def distance(start: Column, end: Column) -> Column:
    """Return the planar Euclidean distance in degrees."""
    return hypot(end["x"] - start["x"], end["y"] - start["y"])


def perimeter(polygon: Column) -> Column:
    """Return the total length of all rings, skipping segments with a null or non-finite coordinate."""
    segments = flatten(transform(drop_nulls(polygon), ring_segments))
    return zeroifnull(
        total(
            transform(
                segments,
                lambda segment: finite(distance(segment["start"], segment["end"])),
            )
        )
    )


def signed_area(ring: Column) -> Column:
    """Return the signed area of a closed ring: positive if counterclockwise, negative if clockwise."""

    def trapezoid_area(segment: Column) -> Column:
        start, end = segment["start"], segment["end"]
        return (start["x"] - end["x"]) / 2 * (start["y"] + end["y"])

    return total(transform(ring_segments(ring), trapezoid_area))


def is_valid_polygon(polygon: Column) -> Column:
    """Check whether the exterior ring has at least three distinct valid points. Never returns null."""
    return (
        array_size(array_distinct(F.filter(get(polygon, 0), on_globe))) >= 3
    ).eqNullSafe(True)


def normalize_ring(ring: Column) -> Column:
    """Drop invalid and consecutive duplicate points, close the ring and orient it counterclockwise."""

    def deduplicate_and_close(points: Column) -> Column:
        deduplicated = F.filter(
            points, lambda point, index: point != points[(index + 1) % size(points)]
        )
        return bind_once(
            deduplicated, lambda vertices: concat(vertices, F.slice(vertices, 1, 1))
        )

    def orient_counterclockwise(points: Column) -> Column:
        return when(signed_area(points) < 0, reverse(points)).otherwise(points)

    return bind_once(
        bind_once(F.filter(ring, on_globe), deduplicate_and_close),
        orient_counterclockwise,
    )


def summarize_polygons(polygons: Column) -> dict[str, Column]:
    """Return the polygon and hole counts, area in square degrees and bounding box. Rings must be oriented."""
    rings = flatten(polygons)
    x, y = (flatten(rings)[axis] for axis in "xy")
    return {
        "n_polygons": zeroifnull(array_size(polygons)),
        "n_holes": zeroifnull(array_size(rings) - array_size(polygons)),
        "area": zeroifnull(total(transform(rings, signed_area))),
        "west": array_min(x),
        "south": array_min(y),
        "east": array_max(x),
        "north": array_max(y),
    }


def to_wkt(polygons: Column) -> Column:
    """Serialize an array of polygons as a well-known text (WKT) MULTIPOLYGON."""

    def format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
        return concat(
            lit("("), array_join(transform(items, format_item), ", "), lit(")")
        )

    def format_ring(ring: Column) -> Column:
        return format_list(ring, lambda point: concat_ws(" ", point["x"], point["y"]))

    return concat(
        lit("MULTIPOLYGON "),
        format_list(polygons, lambda polygon: format_list(polygon, format_ring)),
    )


def to_geojson(polygons: Column) -> Column:
    """Serialize an array of polygons as a GeoJSON MultiPolygon string."""

    def to_positions(ring: Column) -> Column:
        return transform(ring, lambda point: array(point["x"], point["y"]))

    coordinates = transform(polygons, lambda polygon: transform(polygon, to_positions))
    geojson = to_json(
        struct(lit("MultiPolygon").alias("type"), coordinates.alias("coordinates"))
    )
    return when(polygons.isNotNull(), geojson)
