-- The segments that occur once among a unit's valid members.
WITH rings AS (
    SELECT unit_fips, unnest(geometry) AS ring
    FROM unit_members JOIN load_county_shapes USING (fips) JOIN county_shapes ON geoid = fips
    WHERE geometry_status = 'ok'
), pairs AS (
    SELECT unit_fips, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
)
SELECT unit_fips, least(a, b).x AS x1, least(a, b).y AS y1, greatest(a, b).x AS x2, greatest(a, b).y AS y2
FROM pairs WHERE a <> b
GROUP BY ALL HAVING count(*) = 1
