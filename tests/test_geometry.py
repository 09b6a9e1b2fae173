"""Test outlines and polygon unions against known areas and point-in-polygon checks."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallycast.kernels.planar import add_winding, trace_piece
from tallycast.operators.dissolve import EDGES_PER_STRIP, dissolve_units
from tallycast.operators.outline import find_outline_components, compute_unit_outline
from tallycast.queries.regions import dissolve_polygons
from tallycast.queries.reports import drawable_maps
from tallycast.schema import POLYGON_TYPE
from tests.brute_force import is_inside
from tests.support import assert_same_rows, box

HOLLOW_SQUARE = [
    [box(x, y, x + 1, y + 1)] for x in range(3) for y in range(3) if (x, y) != (1, 1)
]

# Each case holds a unit's member polygons and the expected (polygon count, hole count, area) of their union.
UNION_CASES = {
    "shared_border": ([[box(0, 0, 1, 1)], [box(1, 0, 2, 1)[::-1]]], (1, 0, 2)),
    "overlap": ([[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]], (1, 0, 7)),
    "no_shared_points": ([[box(0, 0, 1, 3)], [box(1, 1, 2, 2)]], (1, 0, 4)),
    "identical": ([[box(-5, -5, -4, -4)]] * 3, (1, 0, 1)),
    "nested": ([[box(0, 0, 3, 3)], [box(1, 1, 2, 2)]], (1, 0, 9)),
    "corner_to_corner": ([[box(0, 0, 1, 1)], [box(1, 1, 2, 2)]], (2, 0, 2)),
    "frame": (HOLLOW_SQUARE, (1, 1, 8)),
    "hole_touching_the_border": (HOLLOW_SQUARE[1:], (1, 1, 7)),
    "filled_hole": ([[box(0, 0, 3, 3), box(1, 1, 2, 2)], [box(1, 1, 2, 2)]], (1, 0, 9)),
    "island_with_a_lake": (
        [[box(0, 0, 7, 7), box(1, 1, 6, 6)], [box(2, 2, 5, 5), box(3, 3, 4, 4)]],
        (2, 2, 32),
    ),
    "damaged": (
        [[box(0, 0, 1, 1)[:-1], None, []], [[None, *box(5, 0, 6, 1)]], None],
        (2, 0, 2),
    ),
    "nothing": ([None, []], (0, 0, 0)),
}


def make_shapes_and_units(spark, members_by_unit):
    shapes = [
        (f"{unit}/{n}", rings)
        for unit, members in members_by_unit.items()
        for n, rings in enumerate(members)
    ]
    units = [
        (unit, [f"{unit}/{n}" for n in range(len(members))])
        for unit, members in members_by_unit.items()
    ]
    return (
        spark.createDataFrame(
            shapes, f"fips string, geometry {POLYGON_TYPE}"
        ).withColumn("outer_rings", lit([0])),
        spark.createDataFrame(units, "unit_fips string, members array<string>"),
    )


def assert_covers_the_same_points(polygons, members) -> None:
    vertices = np.array(
        [point for rings in members for ring in rings for point in ring]
    )
    points = np.random.default_rng(0).uniform(
        vertices.min(axis=0), vertices.max(axis=0), (3_000, 2)
    )
    in_any_member = np.any([is_inside(rings, points) for rings in members], axis=0)
    assert (
        sum(is_inside(rings, points).astype(int) for rings in polygons or [])
        == in_any_member
    ).all()


@pytest.mark.parametrize("edges_per_strip", [EDGES_PER_STRIP, 3])
def test_unions_have_expected_polygons_holes_and_areas(spark, edges_per_strip):
    tables = make_shapes_and_units(
        spark, {name: members for name, (members, _) in UNION_CASES.items()}
    )
    rows = dissolve_units(*tables, edges_per_strip).collect()
    actual = {row.unit_fips: (row.n_polygons, row.n_holes, row.area) for row in rows}
    assert actual == {name: expected for name, (_, expected) in UNION_CASES.items()}


@pytest.mark.parametrize("edges_per_strip", [EDGES_PER_STRIP, 5])
def test_unions_of_random_triangles_cover_exactly_their_members(spark, edges_per_strip):
    rng = np.random.default_rng(1)
    vertices = [
        *rng.uniform(-80, -70, (15, 8, 3, 2)),
        *rng.integers(0, 5, (25, 8, 3, 2)).astype(float),
    ]
    units = {
        str(n): [[list(map(tuple, triangle))] for triangle in unit.tolist()]
        for n, unit in enumerate(vertices)
    }
    for row in dissolve_units(
        *make_shapes_and_units(spark, units), edges_per_strip
    ).collect():
        assert_covers_the_same_points(row.polygons, units[row.unit_fips])
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
            for rings in row.polygons
            for ring in rings
        )


def test_dissolved_geojson_covers_member_counties(spark, sample_folder, sample_sql):
    units = sample_sql.run(
        """SELECT unit_fips, list([[[p.x, p.y] FOR p IN ring] FOR ring IN geometry]) AS shapes
           FROM reporting_units JOIN county_shapes ON geoid IN members AND geometry IS NOT NULL GROUP BY ALL"""
    ).to_pylist()
    geojson_by_unit = {
        row.unit_fips: row.geometry
        for row in dissolve_polygons(spark, sample_folder).collect()
    }
    assert units
    for unit in units:
        assert_covers_the_same_points(
            json.loads(geojson_by_unit[unit["unit_fips"]])["coordinates"],
            unit["shapes"],
        )


def test_outline_components_are_unchanged_by_graph_contraction(spark):
    units = {
        "long": [[box(x, 0, x + 1, 1)] for x in range(100)],
        "scattered": [[box(2 * x, 0, 2 * x + 1, 1)] for x in range(30)],
        "frame": HOLLOW_SQUARE,
        "touching": HOLLOW_SQUARE[1:],
    }
    outline = compute_unit_outline(*make_shapes_and_units(spark, units))
    components_df = find_outline_components(outline)
    component_counts = dict(components_df.groupBy("unit_fips").count().collect())
    assert component_counts == {"long": 1, "scattered": 30, "frame": 2, "touching": 1}
    assert components_df.filter("unit_fips = 'long'").first() == (
        "long",
        1,
        0,
        0,
        202,
        202,
    )
    assert_same_rows(find_outline_components(outline, max_links=20), components_df)


def test_each_outline_component_is_traced_in_separate_group(spark, monkeypatch):
    def trace_single_square(edges):
        if len(edges) != 4:
            raise ValueError("Several pieces met in one group")
        return trace_piece(edges)

    monkeypatch.setattr("tallycast.operators.dissolve.trace_piece", trace_single_square)
    hollow_squares = [
        [box(4 * x, 0, 4 * x + 3, 3), box(4 * x + 1, 1, 4 * x + 2, 2)]
        for x in range(40)
    ]
    (row,) = dissolve_units(
        *make_shapes_and_units(spark, {"atolls": hollow_squares}), edges_per_strip=40
    ).collect()
    assert (row.n_polygons, row.n_holes, row.area) == (40, 40, 320)
    assert_covers_the_same_points(row.polygons, hollow_squares)


def test_strip_partitioning_avoids_skew_and_preserves_union_in_any_orientation(
    spark, monkeypatch
):
    def add_winding_with_edge_limit(edges):
        if len(edges) > 80:
            raise ValueError("A border crowds one strip")
        return add_winding(edges)

    members = [
        [box(0, 3 * y, 3, 3 * y + 3), box(1, 3 * y + 1, 2, 3 * y + 2)]
        for y in range(100)
    ]
    members += [[[(2.5, y), (3.7, y + 0.3), (2.6, y + 1)]] for y in range(0, 300, 30)]
    transforms = {
        "north": [[1, 0], [0, 1]],
        "east": [[0, 1], [1, 0]],
        "nw": [[1, 0], [-1, 1]],
        "ne": [[1, 0], [1, 1]],
    }
    units = {
        name: [
            [list(map(tuple, (np.array(ring) @ matrix / 8).tolist())) for ring in rings]
            for rings in members
        ]
        for name, matrix in transforms.items()
    }
    tables = make_shapes_and_units(spark, units)
    expected = dissolve_units(*tables).orderBy("unit_fips").collect()
    assert [(row.n_polygons, row.n_holes) for row in expected] == [(1, 100)] * 4
    monkeypatch.setattr(
        "tallycast.operators.dissolve.add_winding", add_winding_with_edge_limit
    )
    assert (
        dissolve_units(*tables, edges_per_strip=20).orderBy("unit_fips").collect()
        == expected
    )


def test_drawable_maps_include_values_and_geometry_for_each_region(
    spark, awkward_folder, awkward_sql
):
    maps_df = drawable_maps(spark, awkward_folder)
    values = maps_df.unpivot(
        ["geo_level", "geoid"], maps_df.columns[4:10], "name", "value"
    )
    published = spark.createDataFrame(awkward_sql["publish_reports"]).filter(
        "report RLIKE '^(county|state)_'"
    )
    columns = "report", "geoid", "value"
    assert_same_rows(
        values.selectExpr("geo_level || '_' || name AS report", *columns[1:]),
        published.select(*columns),
    )

    shapes = {row.geoid: (row.is_unit, *row[10:]) for row in maps_df.collect()}
    assert shapes["Ash, North"] == shapes["Ash, north"] and shapes["Ash, North"][
        :-1
    ] == (False, 2, 0, 8, 0, 10, 6, 13)
    assert shapes["Ash, Big City"][:-1] == (True, 1, 1, 3.75, -1, 0, 3, 1)
    assert (
        shapes["Ash, Late, East"][:4]
        == shapes['Élm, The "Old" Town'][:4]
        == (False, 1, 0, 1)
    )
    assert shapes["Ash, Miscoded"] == (False, 0, 0, *[None] * 6)
    assert (
        shapes["Ash"][-1]
        == "MULTIPOLYGON (((-100.0 30.0, -90.0 30.0, -90.0 40.0, -100.0 40.0, -100.0 30.0)))"
    )
