"""Read and validate region boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    raise_error,
    when,
)

from tallycast.functions.arithmetic import finite
from tallycast.functions.geometry import geometry_status, point_count, ring_count

# The nesting depth of the coordinates depends on the geometry type, so they are first read as a string.
GEOJSON_SCHEMA = """
    features array<struct<
        properties: struct<GEOID: string, STATEFP: string, NAME: string, ALAND: bigint, AWATER: bigint,
                           INTPTLAT: string, INTPTLON: string>,
        geometry: struct<type: string, coordinates: string>>>
"""

_STRIP_BOM_SQL = """
    CASE WHEN substring(binary(value), 1, 3) = X'EFBBBF' THEN string(substring(binary(value), 4))
         WHEN substring(binary(value), 1, 2) IN (X'FEFF', X'FFFE') THEN decode(binary(value), 'UTF-16')
         ELSE value END
"""


def load_shapes(raw_shapes: DataFrame) -> DataFrame:
    """Rename ``geoid`` to ``fips`` and cast the internal point's coordinates to doubles. No rows are dropped.

    ``outer_rings`` holds the indexes of the exterior rings. It defaults to ``[0]`` if ``raw_shapes`` lacks the column.
    """
    return raw_shapes.select(
        col("geoid").alias("fips"),
        "statefp",
        "name",
        "aland",
        "awater",
        finite(col("intptlat").try_cast("double")).alias("lat"),
        finite(col("intptlon").try_cast("double")).alias("lon"),
        (ring_count(col("geometry")) > 0).alias("has_geometry"),
        "geometry",
        (
            "outer_rings"
            if "outer_rings" in raw_shapes.columns
            else expr("array(0) AS outer_rings")
        ),
    )


def with_geometry_checks(shapes: DataFrame) -> DataFrame:
    """Add ring and point counts, and a geometry status of ok, invalid or missing."""
    geometry = col("geometry")
    checks = {
        "n_rings": ring_count,
        "n_points": point_count,
        "geometry_status": geometry_status,
    }
    return shapes.withColumns({name: check(geometry) for name, check in checks.items()})


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read feature collections of Polygons and MultiPolygons into the schema of the raw shape tables.

    A MultiPolygon's rings are flattened in order, and ``outer_rings`` holds each polygon's start
    index. Files are read in parallel, each as one record. A file that doesn't match the schema
    fails the job, because skipping it would silently drop regions.
    """
    # Spark's JSON file reader would re-read the file for every value that it keeps as a raw string.
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    json_text = expr(_STRIP_BOM_SQL)
    collections = from_json(
        json_text, f"array<struct<{GEOJSON_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    features = files.select(inline(collections)).selectExpr("inline(features)")
    properties = [
        f"properties.{name} AS {name.lower()}"
        for name in features.schema["properties"].dataType.names
    ]
    ring_to_points = "ring -> transform(ring, position -> struct(get(position, 0) AS x, get(position, 1) AS y))"
    return features.withColumn("polygons", _parse_polygons(col("geometry"))).selectExpr(
        *properties,
        f"transform(flatten(polygons), {ring_to_points}) AS geometry",
        "transform(polygons, (rings, i) -> size(flatten(slice(polygons, 1, i)))) AS outer_rings",
    )


def _parse_polygons(geometry: Column) -> Column:
    """Parse a GeoJSON geometry's coordinates, normalized to MultiPolygon nesting."""
    geometry_type = geometry["type"]
    coordinates = geometry["coordinates"]
    json_text = (
        when(geometry_type == "Polygon", concat(lit("["), coordinates, lit("]")))
        .when(geometry_type == "MultiPolygon", coordinates)
        .when(
            geometry.isNotNull(),
            raise_error(concat_ws(" ", lit("Not a boundary geometry:"), geometry_type)),
        )
    )
    return from_json(
        json_text, "array<array<array<array<double>>>>", {"mode": "FAILFAST"}
    )
