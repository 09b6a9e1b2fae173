"""Queries for regions, reporting units and their geometry."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.functions.geometry import to_geojson
from tallycast.operators import outline
from tallycast.operators.dissolve import dissolve_units
from tallycast.operators.regions import county_codes
from tallycast.operators.units import merge_shapes, with_unit_population
from tallycast.plans.features import (
    build_features,
    build_levels,
    load_level_places,
    write_dimension,
)
from tallycast.queries.common import (
    county_reports,
    create_job_output_path,
    build_mapped_county_features,
)
from tallycast.reporting import audits
from tallycast.reporting.maps import in_viewport
from tallycast.schema import TARGETS
from tallycast.sources.boundaries import load_shapes
from tallycast.sources.inputs import Inputs
from tallycast.sources.population import load_population, parse_responses
from tallycast.storage.scratch import materialize


def county_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of counties with a shape: names, FIPS code, area, interior point and population.

    Reporting units replace their members, and counties that never reported take their name from the
    shape so that maps have no gaps. Counts of excluded records are written to a second table.
    """
    dimension_table, _losses_table = write_dimension(
        build_mapped_county_features(spark, folder), create_job_output_path(spark)
    )
    return dimension_table.read()


def state_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of reporting states with a shape: FIPS code, area, interior point and population."""
    dimension_table, _losses_table = write_dimension(
        build_features(Inputs(spark, folder), "state"), create_job_output_path(spark)
    )
    return dimension_table.read()


def county_dimension_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reporting regions and shapes excluded from the county dimension."""
    features = build_mapped_county_features(spark, folder)
    return audits.dimension_losses(
        features.codes, features.places, materialize(features.dimension, "dimension")
    )


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reporting county's latest names and FIPS code, plus the code used to join to its shape.

    The two codes differ for reporting units, which are matched by name.
    """
    return county_codes(
        _load_county_histories(spark, folder), Inputs(spark, folder)["reporting_units"]
    )


def unmatched_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return reporting counties that have no matching shape, with the reason and the excluded counts."""
    shapes_df, units_df = _load_shapes_and_units(spark, folder)
    histories_df = _load_county_histories(spark, folder, *TARGETS)
    codes_df = county_codes(histories_df, units_df)
    return audits.unmatched_regions(
        codes_df, histories_df, shapes_df, merge_shapes(shapes_df, units_df), units_df
    )


def merged_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return county boundaries, merging the members of each reporting unit that replaces them.

    A unit's area is the sum of its members' areas, and its interior point is the mean of theirs.
    """
    return merge_shapes(*_load_shapes_and_units(spark, folder))


def unit_population(spark: SparkSession, folder: str) -> DataFrame:
    """Return the population of each county and reporting unit.

    A unit's population is summed over its members and serves as the denominator for its rates.
    """
    inputs = Inputs(spark, folder)
    return with_unit_population(
        load_population(inputs["county_census"], "county"), inputs["reporting_units"]
    )


def unit_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boundary segments of each reporting unit.

    Segments shared by members occur twice and cancel out. Unlike ``dissolve_polygons``, this requires
    adjacent members to share vertices.
    """
    return outline.compute_unit_outline(*_load_shapes_and_units(spark, folder))


def unit_outline_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the components of each reporting unit's outline: outer boundaries, detached parts and holes."""
    return outline.find_outline_components(unit_outline(spark, folder))


def dissolve_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve each reporting unit into one GeoJSON MultiPolygon, or null if no member has valid geometry.

    This is a geometric union, so members may overlap or touch without sharing vertices. The result also
    includes polygon and hole counts and the area in square degrees.
    """
    dissolved_df = dissolve_units(*_load_shapes_and_units(spark, folder))
    geometry = to_geojson(col("polygons")).alias("geometry")
    return dissolved_df.select("unit_fips", "n_polygons", "n_holes", "area", geometry)


def census_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of county population data for each state.

    ``status`` is 'absent', 'failed', 'partial' or 'complete' and indicates which requests to retry.
    """
    inputs = Inputs(spark, folder)
    return audits.population_coverage(
        load_level_places(inputs, "county"),
        parse_responses(inputs["county_census"], "county"),
    )


def viewport_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the states and counties within the mainland map viewport."""
    visible_dfs = (
        in_viewport(features.dimension).selectExpr(
            f"'{level}' AS geo_level", "geoid", "fips", "lat", "lon", "pop"
        )
        for level, features in build_levels(Inputs(spark, folder), targets=()).items()
    )
    return functools.reduce(DataFrame.unionByName, visible_dfs)


def _load_shapes_and_units(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return load_shapes(inputs["county_shapes"]), inputs["reporting_units"]


def _load_county_histories(
    spark: SparkSession, folder: str, *targets: str
) -> DataFrame:
    return materialize(
        county_reports(spark, folder).regions(targets), "county-histories"
    )
