"""Build the region dimension, which maps each region to its FIPS code, boundary attributes and population."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallycast.operators.partitioning import join_salted

PLACE_ATTRIBUTES = ["aland", "lat", "lon", "has_geometry", "pop"]


def with_population(shapes: DataFrame, population: DataFrame) -> DataFrame:
    """Build the places table by left-joining population onto shapes and dropping the geometry."""
    places = shapes.join(population.select("fips", "pop"), "fips", "left")
    return places.select("fips", "statefp", "name", *PLACE_ATTRIBUTES)


def county_codes(regions: DataFrame, units: DataFrame) -> DataFrame:
    """Return each region's latest names and FIPS code (``own_fips``), plus its join key for shapes (``fips``).

    A region whose name matches a reporting unit is assigned the unit's code, unless a region
    already reports under that code.
    """
    regions = regions.select("geoid", "state", "county", "own_fips")
    used_codes = regions.selectExpr("own_fips AS unit_fips").distinct()
    code_overrides = (
        units.join(used_codes, "unit_fips", "left_anti")
        .groupBy(col("unit_geoid").alias("geoid"))
        .agg(expr("max(unit_fips) AS unit_fips"))
    )
    return regions.join(code_overrides, "geoid", "left").selectExpr(
        *regions.columns,
        "coalesce(unit_fips, own_fips) AS fips",
        "unit_fips IS NOT NULL AS relabelled",
    )


def county_dimension(codes: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per county that has a shape, including counties with no reports.

    An unmatched shape derives its ``geoid`` from its own name and the state of the regions with the
    same ``statefp``. Rows are deduplicated on ``geoid``, preferring reporting regions, then the lowest code.
    """
    reported = codes.join(places, "fips").withColumn("reported", lit(True))
    state_names = reported.groupBy("statefp").agg(expr("max_by(state, geoid) AS state"))
    unmatched = places.join(codes.select("fips").distinct(), "fips", "left_anti")
    unreported = (
        join_salted(unmatched, state_names, "statefp", spread_by="fips")
        .selectExpr(
            "*", "state || ', ' || name AS geoid", "name AS county", "false AS reported"
        )
        .filter("geoid IS NOT NULL")
    )
    attributes = ", ".join(["state", "county", "fips", "reported", *PLACE_ATTRIBUTES])
    return (
        reported.unionByName(unreported, allowMissingColumns=True)
        .groupBy("geoid")
        .agg(
            expr(f"min_by(struct({attributes}), struct(NOT reported, fips)) AS region")
        )
        .select("geoid", "region.*")
    )


def state_codes(regions: DataFrame) -> DataFrame:
    """Return each state's latest FIPS code."""
    return regions.selectExpr("geoid", "own_fips AS fips")


def state_dimension(codes: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per reporting state whose FIPS code matches a shape."""
    return codes.join(places, "fips").select("geoid", "fips", *PLACE_ATTRIBUTES)
