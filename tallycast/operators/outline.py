"""Compute outlines of reporting units whose counties have identical vertices along shared borders."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, flatten, inline, transform

from tallycast.functions.geometry import geometry_status, ring_segments
from tallycast.kernels.components import label_points
from tallycast.operators.ranking import with_row_number
from tallycast.operators.units import memberships
from tallycast.storage.scratch import materialize

MAX_EDGES_PER_TASK = 200_000

_COMPONENT_AGGREGATES = (
    "min(corner) AS corner",
    "sum(n_segments) AS n_segments",
    "sum(perimeter) AS perimeter",
)


def compute_unit_outline(shapes: DataFrame, units: DataFrame) -> DataFrame:
    """Return the undirected segments that occur exactly once among a unit's valid members; shared borders occur twice."""
    valid_shapes = shapes.filter(geometry_status(col("geometry")) == "ok").select(
        "fips", "geometry"
    )
    return (
        memberships(units)
        .join(valid_shapes, "fips")
        .select("unit_fips", inline(flatten(transform("geometry", ring_segments))))
        .filter("start <> end")
        .selectExpr(
            "unit_fips", "least(start, end) AS low", "greatest(start, end) AS high"
        )
        .selectExpr(
            "unit_fips", "low.x AS x1", "low.y AS y1", "high.x AS x2", "high.y AS y2"
        )
        .groupBy("unit_fips", "x1", "y1", "x2", "y2")
        .count()
        .filter("count = 1")
        .drop("count")
    )


def find_outline_components(
    outline: DataFrame, max_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each outline's connected components, numbered by smallest vertex, with segment count and perimeter.

    Segments are treated as graph edges. Units with more than ``max_links`` edges are first contracted
    in distributed passes, each of which roughly halves a ring, until they fit in one task.
    """
    edges = outline.selectExpr(
        "unit_fips",
        "concat_ws(' ', x1 + 0, y1 + 0) AS a",
        "concat_ws(' ', x2 + 0, y2 + 0) AS b",
        "struct(x1 AS x, y1 AS y) AS corner",
        "1L AS n_segments",
        "hypot(x2 - x1, y2 - y1) AS perimeter",
    )
    for seed in itertools.count():
        edges = materialize(edges, "outline-links")
        large_units = (
            edges.filter("a <> b")
            .groupBy("unit_fips")
            .count()
            .filter(col("count") > max_links)
        )
        if large_units.isEmpty():
            break
        contracted = _contract_graph(
            edges.join(large_units, "unit_fips", "left_semi"), seed
        )
        edges = edges.join(large_units, "unit_fips", "left_anti").unionByName(
            contracted
        )

    edges_by_unit = (
        edges.filter("a <> b").select("unit_fips", "a", "b").groupBy("unit_fips")
    )
    labels = edges_by_unit.applyInArrow(
        label_points, "unit_fips string, a string, label string"
    )
    components = (
        edges.join(labels, ["unit_fips", "a"], "left")
        .groupBy("unit_fips", coalesce("label", "a"))
        .agg(*map(expr, _COMPONENT_AGGREGATES))
        .selectExpr(
            "unit_fips", "corner.*", "int(n_segments) AS n_segments", "perimeter"
        )
    )
    numbered = with_row_number(components, "piece", ["x", "y"], by=["unit_fips"])
    return numbered.selectExpr(
        "unit_fips", "int(piece) AS piece", "x", "y", "n_segments", "perimeter"
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Relabel each vertex as the lowest-hash vertex among itself and its neighbours, then merge duplicate edges."""
    min_hash_endpoint = f"least(struct(xxhash64({seed}, a) AS hash, a AS name), struct(xxhash64({seed}, b) AS hash, b AS name))"
    labels = (
        edges.selectExpr(
            "unit_fips",
            "explode(array(a, b)) AS point",
            f"{min_hash_endpoint} AS lowest",
        )
        .groupBy("unit_fips", "point")
        .agg(expr("min(lowest).name AS name"))
    )
    return (
        edges.join(labels.toDF("unit_fips", "a", "new_a"), ["unit_fips", "a"])
        .join(labels.toDF("unit_fips", "b", "new_b"), ["unit_fips", "b"])
        .groupBy(
            "unit_fips",
            expr("least(new_a, new_b) AS a"),
            expr("greatest(new_a, new_b) AS b"),
        )
        .agg(*map(expr, _COMPONENT_AGGREGATES))
    )
