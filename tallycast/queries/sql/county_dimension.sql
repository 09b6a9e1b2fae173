-- One row per named county shape.
WITH matched AS (
    SELECT * FROM merged_shapes LEFT JOIN region_codes USING (fips)
), state_names AS (
    SELECT statefp, arg_max(state, geoid) AS state_name FROM matched WHERE geoid IS NOT NULL GROUP BY statefp
), named AS (
    SELECT coalesce(geoid, state_name || ', ' || name) AS geoid, coalesce(state, state_name) AS state,
           coalesce(county, name) AS county, fips, matched.geoid IS NOT NULL AS reported,
           aland, lat, lon, has_geometry
    FROM matched LEFT JOIN state_names USING (statefp)
)
SELECT named.*, pop FROM named LEFT JOIN unit_population USING (fips)
WHERE geoid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY reported DESC, fips) = 1
