-- The dimensions of both levels, with the number of people that their maps count per.
SELECT 'county' AS geo_level, 1000e0 AS per, geoid, fips, lat, lon, has_geometry, pop, aland FROM county_dimension
UNION ALL
SELECT 'state', 100000e0, geoid, fips, lat, lon, has_geometry, pop, aland FROM state_dimension
