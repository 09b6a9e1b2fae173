-- One row per reporting state with a shape.
WITH latest AS (
    SELECT geoid, arg_max(fips, date) FILTER (WHERE fips IS NOT NULL) AS fips FROM load_state_reports GROUP BY geoid
)
SELECT latest.geoid, latest.fips, aland,
       CASE WHEN isfinite(try_cast(intptlat AS DOUBLE)) THEN try_cast(intptlat AS DOUBLE) END AS lat,
       CASE WHEN isfinite(try_cast(intptlon AS DOUBLE)) THEN try_cast(intptlon AS DOUBLE) END AS lon,
       coalesce(len(geometry), 0) > 0 AS has_geometry, pop
FROM latest
JOIN state_shapes ON state_shapes.geoid = latest.fips
LEFT JOIN latest_populations p ON p.geo_level = 'state' AND p.fips = latest.fips
