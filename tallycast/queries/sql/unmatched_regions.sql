-- The regions whose code matches no shape.
SELECT geoid, c.fips,
       CASE WHEN c.fips IS NULL THEN 'no_code'
            WHEN c.fips IN (SELECT unit_fips FROM reporting_units) THEN 'unit_without_shape'
            WHEN c.fips IN (SELECT geoid FROM county_shapes) THEN 'replaced_by_unit'
            ELSE 'unknown_code' END AS reason,
       date AS last_date, cases, deaths
FROM region_codes c JOIN latest_county_reports USING (geoid)
WHERE c.fips IS NULL OR c.fips NOT IN (SELECT fips FROM merged_shapes)
