"""Dissolve each reporting unit's counties into their union, even if they overlap or share no vertices.

Each ring is converted to weighted edges, so that the sum of the weights below a point (its winding
number) counts the counties covering it. Shared borders cancel in an aggregation. The remaining edges
are split at their intersections, and those with the interior on only one side form the boundary. Both
steps are partitioned into narrow strips, so a large unit is spread over many tasks. Strips are slanted
where north-south borders would skew vertical ones; the partitioning doesn't affect the result. Each
connected component of the boundary is then traced independently, and only completed rings are
collected into the unit's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lead,
    lit,
    min_by,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from tallycast.functions.geometry import (
    summarize_polygons,
    on_globe,
    ring_segments,
    signed_area,
)
from tallycast.kernels.planar import ENDPOINT_COLS, add_winding, find_nodes, trace_piece
from tallycast.operators.components import connected_components
from tallycast.operators.units import memberships
from tallycast.storage.scratch import materialize

# Coordinates are stored as integer multiples of 1e-7 degrees, about a centimetre, for exact arithmetic.
GRID_SCALE = 10_000_000
EDGES_PER_STRIP = 2_000

_REVERSED_ENDPOINT_COLS = ENDPOINT_COLS[2:] + ENDPOINT_COLS[:2]
_STRIP_SCHEMA = "unit_fips string, x1 long, y1 long, x2 long, y2 long, weight long, slant int, home long, strip long"
# A strip is a range of the projection x + slant * y. Below are the candidate slants and the endpoint projections.
_SLANTS = [-1, 0, 1]
_ACROSS_1 = "(x1 + slant * y1)"
_ACROSS_2 = "(x2 + slant * y2)"


def dissolve_units(
    shapes: DataFrame, units: DataFrame, edges_per_strip: int = EDGES_PER_STRIP
) -> DataFrame:
    """Return one row per unit with its dissolved ``polygons`` and the ``summarize_polygons`` columns.

    Each polygon is a counterclockwise outer ring followed by its clockwise holes, and polygons are
    sorted largest first. Open rings are closed and invalid coordinates skipped. ``polygons`` is null
    for a unit with no usable member geometry.
    """
    edges = materialize(
        _cancel_opposite_edges(
            _extract_ring_edges(memberships(units).join(shapes, "fips"))
        ),
        "unit-edges",
    )
    layout = materialize(_layout(edges, edges_per_strip), "unit-strips")
    boundary = materialize(
        _find_boundary_edges(
            _cancel_opposite_edges(_split_edges_at_nodes(edges, layout)), layout
        ),
        "unit-outlines",
    )
    grid_polygons = _build_polygons(
        materialize(_build_rings(boundary), "unit-rings"), layout
    )
    to_degrees = f"ring -> transform(ring, p -> struct(p.x / {GRID_SCALE} AS x, p.y / {GRID_SCALE} AS y))"
    return (
        units.join(grid_polygons, "unit_fips", "left")
        .selectExpr(
            "unit_fips",
            f"transform(polygons, rings -> transform(rings, {to_degrees})) AS polygons",
        )
        .withColumns(summarize_polygons(col("polygons")))
    )


def _extract_ring_edges(members: DataFrame) -> DataFrame:
    """Return directed edges with weight 1 if the county lies on their left, otherwise -1."""

    def snap_to_grid(point: Column) -> Column:
        return struct(
            *(rint(point[axis] * GRID_SCALE).cast("long").alias(axis) for axis in "xy")
        )

    rings = (
        members.selectExpr(
            "unit_fips", "outer_rings", "posexplode(geometry) AS (ring_no, ring)"
        )
        .withColumn("ring", transform(F.filter("ring", on_globe), snap_to_grid))
        .withColumn("ring", expr("ring || slice(ring, 1, 1)"))
    )
    is_outer = expr("array_contains(outer_rings, ring_no)")
    is_counterclockwise = signed_area(col("ring")) >= 0
    weight = when(is_outer == is_counterclockwise, 1).otherwise(-1)
    return rings.withColumn("weight", weight).select(
        "unit_fips", "weight", inline(ring_segments(col("ring")))
    )


def _cancel_opposite_edges(directed_edges: DataFrame) -> DataFrame:
    """Orient edges from their smaller endpoint, sum the weights of duplicates and drop those that sum to zero."""
    return (
        directed_edges.filter("start <> end")
        .selectExpr("*", "least(start, end) AS low", "greatest(start, end) AS high")
        .groupBy(
            "unit_fips",
            *map(expr, ("low.x AS x1", "low.y AS y1", "high.x AS x2", "high.y AS y2")),
        )
        .agg(expr("sum(if(start < end, weight, -weight)) AS weight"))
        .filter("weight <> 0")
    )


def _layout(edges: DataFrame, edges_per_strip: int) -> DataFrame:
    """Choose each large unit's number of ``strips``, their range (``reach``) and the ``slant`` minimizing the largest strip."""
    strip_counts = edges.groupBy("unit_fips").agg(
        expr(f"count(*) DIV {edges_per_strip} AS strips")
    )
    large_unit_edges = edges.join(
        materialize(strip_counts.filter("strips > 1"), "large-units"), "unit_fips"
    )
    # Use percentiles so that outlying islands fall into the outermost strips instead of widening every strip.
    bounds = expr(f"percentile_approx({_ACROSS_1}, array(0.01, 0.99), 200) AS reach")
    with_slants = large_unit_edges.withColumn("slant", explode(lit(_SLANTS)))
    candidate_layouts = materialize(
        with_slants.groupBy("unit_fips", "slant", "strips").agg(bounds), "unit-slants"
    )
    strip_sizes = (
        _replicate_to_strips(large_unit_edges.drop("strips"), candidate_layouts)
        .groupBy("unit_fips", "slant", "strip")
        .count()
    )
    max_strip_sizes = strip_sizes.groupBy("unit_fips", "slant").agg(
        F.max("count").alias("fullest")
    )
    best_slants = max_strip_sizes.groupBy("unit_fips").agg(
        F.min(struct("fullest", "slant"))["slant"].alias("slant")
    )
    return candidate_layouts.join(best_slants, ["unit_fips", "slant"])


def _split_edges_at_nodes(edges: DataFrame, layout: DataFrame) -> DataFrame:
    """Split each edge wherever another edge ends on it or crosses it."""
    nodes = _group_by_strip(edges, layout).applyInArrow(
        find_nodes, f"{_STRIP_SCHEMA}, x long, y long"
    )
    edge_window = Window.partitionBy("unit_fips", *ENDPOINT_COLS).orderBy(
        "x", expr("if(y1 < y2, y, -y)")
    )
    node = struct("x", "y")
    return nodes.select(
        "unit_fips",
        "weight",
        node.alias("start"),
        lead(node).over(edge_window).alias("end"),
    )


def _find_boundary_edges(edges: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the edges with the interior on only one side, oriented so that it lies on their left."""
    return (
        _group_by_strip(edges, layout)
        .applyInArrow(add_winding, f"{_STRIP_SCHEMA}, winding long")
        .filter("strip = home AND (winding = 0 OR winding + weight = 0)")
        .selectExpr(
            "unit_fips",
            *(
                f"if(winding = 0, {a}, {b}) AS {a}"
                for a, b in zip(ENDPOINT_COLS, _REVERSED_ENDPOINT_COLS, strict=True)
            ),
        )
    )


def _build_rings(boundary: DataFrame) -> DataFrame:
    """Trace each ``ring`` and return it with its signed ``area`` and its first edge as an identifier (``name``)."""
    edges = boundary.selectExpr(
        "*", "xxhash64(unit_fips, x1, y1) AS a", "xxhash64(unit_fips, x2, y2) AS b"
    )
    by_component = edges.join(
        connected_components(edges).toDF("a", "piece"), "a"
    ).groupBy("unit_fips", "piece")
    rings = by_component.applyInArrow(
        trace_piece, "unit_fips string, ring array<struct<x:long,y:long>>, area double"
    )
    return rings.withColumn("name", F.slice("ring", 1, 2))


def _build_polygons(rings: DataFrame, layout: DataFrame) -> DataFrame:
    """Build polygons by assigning each hole to its smallest enclosing outer ring, using even-odd ray casting."""
    shell_segments = rings.filter("area > 0").select(
        "unit_fips", "name", "area", inline(ring_segments(col("ring")))
    )
    endpoint_exprs = "start.x AS x1", "start.y AS y1", "end.x AS x2", "end.y AS y2"
    edges = _replicate_to_strips(
        shell_segments.selectExpr(
            "unit_fips", "name AS shell", "area", *endpoint_exprs
        ),
        layout,
    )
    # Test the midpoint of each hole's first edge, doubled to keep integer coordinates.
    midpoint_exprs = (f"ring[0].{axis} + ring[1].{axis} AS {axis}" for axis in "xy")
    holes = _with_strip_layout(
        rings.filter("area < 0").selectExpr("unit_fips", "name", *midpoint_exprs),
        layout,
    )
    projection = "shiftright(x + slant * y, 1)"
    candidates = holes.withColumn("strip", expr(_strip_index_sql(projection))).join(
        edges, ["unit_fips", "slant", "strip"]
    )
    straddles_ray = f"({_ACROSS_1} <= {projection}) <> ({_ACROSS_2} <= {projection})"
    is_on_left = "(x2 - x1) * 1BD * (y - 2 * y1) > (y2 - y1) * 1BD * (x - 2 * x1)"
    crossings = candidates.filter(
        f"{straddles_ray} AND ({_ACROSS_1} < {_ACROSS_2}) = ({is_on_left})"
    )
    enclosing_shells = (
        crossings.groupBy("unit_fips", "name", "shell", "area")
        .count()
        .filter("count % 2 = 1")
    )
    parent_shells = enclosing_shells.groupBy("unit_fips", "name").agg(
        min_by("shell", "area").alias("shell")
    )

    def collect_by_area_desc(col_name: str) -> Column:
        return sort_array(collect_list(struct("area", col_name)), asc=False)[col_name]

    by_shell = rings.join(parent_shells, ["unit_fips", "name"], "left").groupBy(
        "unit_fips", coalesce("shell", "name")
    )
    polygons = by_shell.agg(
        F.max("area").alias("area"), collect_by_area_desc("ring").alias("polygon")
    )
    return polygons.groupBy("unit_fips").agg(
        collect_by_area_desc("polygon").alias("polygons")
    )


def _group_by_strip(edges: DataFrame, layout: DataFrame) -> GroupedData:
    return _replicate_to_strips(edges, layout).groupBy("unit_fips", "strip")


def _replicate_to_strips(edges: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate each edge to the strip of every grid cell it touches. ``home`` is the strip containing its midpoint."""
    first_strip = _strip_index_sql(f"least({_ACROSS_1}, {_ACROSS_2}) - abs(slant)")
    last_strip = _strip_index_sql(f"greatest({_ACROSS_1}, {_ACROSS_2}) + abs(slant)")
    midpoint_strip = _strip_index_sql(f"shiftright({_ACROSS_1} + {_ACROSS_2}, 1)")
    spanned_strips = f"explode(sequence({first_strip}, {last_strip}))"
    return _with_strip_layout(edges, layout).selectExpr(
        *edges.columns,
        "slant",
        f"{midpoint_strip} AS home",
        f"{spanned_strips} AS strip",
    )


def _with_strip_layout(df: DataFrame, layout: DataFrame) -> DataFrame:
    """Join each unit's strip layout, defaulting to a single vertical strip."""
    return df.join(layout, "unit_fips", "left").fillna({"slant": 0})


def _strip_index_sql(projection: str) -> str:
    return f"coalesce(width_bucket({projection}, reach[0], reach[1], strips), 0)"
