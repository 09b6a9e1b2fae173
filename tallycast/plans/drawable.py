"""Publish render-ready maps by joining each value to its region's geometry."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, lit, size, when

from tallycast.functions.geometry import (
    summarize_polygons,
    is_valid_polygon,
    normalize_ring,
    to_wkt,
)
from tallycast.operators.dissolve import dissolve_units
from tallycast.operators.units import merge_shapes
from tallycast.plans.features import Features, build_levels
from tallycast.plans.reports import (
    build_classified_maps,
    get_panels_by_level,
    build_report_titles,
)
from tallycast.reporting.maps import MAP_DATES, MAP_KEY
from tallycast.session import run_in_parallel
from tallycast.sources.boundaries import load_shapes
from tallycast.sources.inputs import Inputs
from tallycast.storage.scratch import materialize
from tallycast.storage.table import Table, write_table

REGION_KEY = ["geo_level", "geoid"]
_GEOMETRY_COLUMNS = ["fips", "geometry", "outer_rings"]


def publish_maps(inputs: Inputs, output: str) -> tuple[Table, Table]:
    """Overwrite and return ``geometries`` (keyed by level and geoid) and ``maps`` (twelve titled map partitions)."""

    def build_map_values() -> tuple[Mapping[str, Features], DataFrame]:
        levels = build_levels(inputs, last_dates=MAP_DATES)
        # Materialize the county dimension: it takes many joins, and both the values and the geometries use it.
        counties = levels["county"]
        levels["county"] = replace(
            counties, dimension=materialize(counties.dimension, "county-dimension")
        )
        return levels, build_classified_maps(get_panels_by_level(levels))

    (levels, maps), region_polygons = run_in_parallel(
        inputs.spark,
        build_map_values,
        lambda: materialize(_build_region_polygons(inputs), "outlines"),
    )
    geometries = write_table(
        _build_geometries(levels, region_polygons), f"{output}/geometries"
    )
    maps_with_wkt = maps.join(
        geometries.read().select(*REGION_KEY, "fips", "wkt"), REGION_KEY
    )
    titles = {
        name: title
        for name, title in build_report_titles(levels).items()
        if name.startswith(tuple(levels))
    }
    return geometries, write_table(
        maps_with_wkt, f"{output}/maps", concat_ws("_", *MAP_KEY), titles=titles
    )


def _build_geometries(
    levels: Mapping[str, Features], region_polygons: DataFrame
) -> DataFrame:
    """Return one row per mapped region. Regions with no valid polygon get zero counts and null geometry fields."""
    counties, states = (
        features.dimension.filter("has_geometry").select(
            lit(level).alias("geo_level"), "geoid", "fips"
        )
        for level, features in levels.items()
    )
    regions = counties.union(states).join(
        region_polygons, concat_ws("/", "geo_level", "fips") == col("unit_fips"), "left"
    )
    polygons = col("polygons")
    columns = summarize_polygons(polygons) | {"wkt": to_wkt(polygons)}
    columns["area"] = when(polygons.isNotNull(), columns["area"])
    return (
        regions.fillna({"is_unit": False})
        .withColumns(columns)
        .select(*REGION_KEY, "fips", "is_unit", *columns)
    )


def _build_region_polygons(inputs: Inputs) -> DataFrame:
    """Build ``polygons`` for each state, county and merged unit, keyed by ``unit_fips`` as ``<level>/<code>``.

    Most regions have a single ring, which only needs to be normalized. The rest are dissolved.
    """
    states = (
        load_shapes(inputs["state_shapes"])
        .filter(is_valid_polygon(col("geometry")))
        .select(_GEOMETRY_COLUMNS)
    )
    geometries = materialize(
        _prefix_fips_with_level(_select_county_geometries(inputs), "county").union(
            _prefix_fips_with_level(states, "state")
        ),
        "drawings",
    )
    units = inputs["reporting_units"]
    shapes = load_shapes(inputs["county_shapes"])
    merged_codes = (
        merge_shapes(shapes, units)
        .filter("n_members > 0")
        .selectExpr("fips AS unit_fips")
    )
    merged_units = units.join(merged_codes, "unit_fips").selectExpr(
        "'county/' || unit_fips AS unit_fips",
        "transform(members, code -> 'county/' || code) AS members",
        "true AS is_unit",
    )
    ring_counts = geometries.groupBy(col("fips").alias("unit_fips")).agg(
        F.sum(size("geometry")).alias("n_rings")
    )
    non_units = ring_counts.join(merged_units, "unit_fips", "left_anti")
    non_units = non_units.withColumns(
        {"members": array("unit_fips"), "is_unit": lit(False)}
    )

    composite = materialize(
        merged_units.union(non_units.filter("n_rings > 1").drop("n_rings")),
        "composite-regions",
    )
    dissolved = dissolve_units(geometries, composite).join(composite, "unit_fips")
    single_ring = geometries.withColumnRenamed("fips", "unit_fips").join(
        composite, "unit_fips", "left_anti"
    )
    ring = normalize_ring(col("geometry")[0])
    normalized = single_ring.withColumns(
        {"is_unit": lit(False), "polygons": array(array(ring))}
    )
    return DataFrame.union(
        *(
            df.select("unit_fips", "is_unit", "polygons")
            for df in (dissolved, normalized)
        )
    )


def _select_county_geometries(inputs: Inputs) -> DataFrame:
    """Return each county's valid overrides from ``county_polygons``, falling back to its original shape if valid."""
    shapes = (
        load_shapes(inputs["county_shapes"])
        .filter(is_valid_polygon(col("geometry")))
        .select(_GEOMETRY_COLUMNS)
    )
    if not inputs.has("county_polygons"):
        return shapes
    overrides = (
        inputs["county_polygons"]
        .filter(is_valid_polygon(col("geometry")))
        .select("geoid", "geometry", lit([0]))
    )
    return shapes.join(overrides.toDF(*_GEOMETRY_COLUMNS), "fips", "left_anti").union(
        overrides
    )


def _prefix_fips_with_level(geometries: DataFrame, level: str) -> DataFrame:
    return geometries.withColumn("fips", concat(lit(f"{level}/"), "fips"))
