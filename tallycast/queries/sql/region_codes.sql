-- Each region's latest attributes, relabelled with a unit's code where that is free.
WITH latest AS (
    SELECT geoid, arg_max(state, date) AS state, arg_max(county, date) AS county,
           arg_max(fips, date) FILTER (WHERE fips IS NOT NULL) AS own_fips
    FROM load_county_reports GROUP BY geoid
), labels AS (
    SELECT unit_geoid AS geoid, max(unit_fips) AS unit_fips
    FROM reporting_units ANTI JOIN latest ON unit_fips = own_fips
    GROUP BY unit_geoid
)
SELECT latest.*, coalesce(unit_fips, own_fips) AS fips, unit_fips IS NOT NULL AS relabelled
FROM latest LEFT JOIN labels USING (geoid)
