-- How many regions and shapes the county dimension leaves out.
SELECT 'region' AS kind, count(*) AS n_total,
       count(*) FILTER (WHERE geoid NOT IN (SELECT geoid FROM county_dimension WHERE reported)) AS n_dropped
FROM region_codes
UNION ALL
SELECT 'shape', count(*), count(*) FILTER (WHERE fips NOT IN (SELECT fips FROM county_dimension)) FROM merged_shapes
