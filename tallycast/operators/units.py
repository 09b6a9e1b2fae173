"""Reporting units: cities that report under their own name and span several counties."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, expr, lit, zeroifnull

Aggregate = Callable[[str], Column]
Aggregates = Mapping[str, Aggregate]

# Aggregate functions that roll member attributes up to their unit.
SHAPE_AGGREGATES: Aggregates = MappingProxyType(
    {"aland": F.sum, "awater": F.sum, "lat": avg, "lon": avg, "has_geometry": bool_or}
)


def memberships(units: DataFrame) -> DataFrame:
    """Explode each unit to one row per distinct member ``fips``. A unit with no members gets a null ``fips``."""
    return units.selectExpr(
        "unit_fips", "explode_outer(array_distinct(members)) AS fips"
    )


def merge_shapes(
    shapes: DataFrame, units: DataFrame, aggregates: Aggregates = SHAPE_AGGREGATES
) -> DataFrame:
    """Merge the members of each ``replaces_members`` unit, by default summing areas and averaging coordinates."""
    shapes = shapes.select("fips", "statefp", "name", *aggregates)
    members = memberships(units.filter("replaces_members")).join(shapes, "fips")
    merged = members.groupBy(col("unit_fips").alias("fips")).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items()),
        expr("CAST(count(*) AS int) AS n_members"),
    )
    replaced_codes = members.selectExpr(
        "explode(array(fips, unit_fips)) AS fips"
    ).distinct()
    unmerged = shapes.join(replaced_codes, "fips", "left_anti").withColumn(
        "n_members", lit(0)
    )
    return unmerged.unionByName(merged, allowMissingColumns=True)


def with_unit_population(
    population: DataFrame, units: DataFrame, aggregate: Aggregate = F.sum
) -> DataFrame:
    """Add a row per unit with its members' total population, or 0 if none is known. Member rows are retained."""
    counties = population.select("fips", "pop")
    unit_population = (
        memberships(units)
        .join(counties, "fips", "left")
        .groupBy("unit_fips")
        .agg(
            zeroifnull(aggregate("pop")).alias("pop"),
            expr("CAST(count(pop) AS int) AS n_members"),
        )
        .selectExpr("unit_fips AS fips", "pop", "true AS is_unit", "n_members")
    )
    non_units = counties.join(
        units.selectExpr("unit_fips AS fips"), "fips", "left_anti"
    )
    return unit_population.unionByName(
        non_units.selectExpr("*", "false AS is_unit", "0 AS n_members")
    )
