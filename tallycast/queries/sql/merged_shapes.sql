-- The county shapes with replacing units in the place of their members.
WITH members AS (
    SELECT * FROM unit_members JOIN load_county_shapes USING (fips) WHERE replaces_members
)
SELECT fips, statefp, name, aland, awater, lat, lon, geometry_status <> 'missing' AS has_geometry, 0 AS n_members
FROM load_county_shapes
WHERE fips NOT IN (SELECT fips FROM members) AND fips NOT IN (SELECT unit_fips FROM members)
UNION ALL
SELECT unit_fips, NULL, NULL, sum(aland)::BIGINT, sum(awater)::BIGINT, avg(lat), avg(lon),
       bool_or(geometry_status <> 'missing'), count(*)::INT
FROM members GROUP BY unit_fips
