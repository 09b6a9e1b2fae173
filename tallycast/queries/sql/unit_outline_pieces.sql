-- Connected pieces, found by spreading each point's smallest known neighbour until nothing changes.
WITH RECURSIVE links AS (
    SELECT unit_fips, [x1, y1] AS a, [x2, y2] AS b FROM unit_outline
    UNION ALL
    SELECT unit_fips, [x2, y2], [x1, y1] FROM unit_outline
), reached AS (
    SELECT unit_fips, a, a AS corner FROM links GROUP BY unit_fips, a HAVING a < min(b)
    UNION
    SELECT unit_fips, b, corner FROM reached JOIN links USING (unit_fips, a) WHERE corner < b
), corners AS (
    SELECT unit_fips, a, min(corner) AS corner FROM reached GROUP BY ALL
)
SELECT unit_fips, (row_number() OVER (PARTITION BY unit_fips ORDER BY corner))::INT AS piece,
       corner[1] AS x, corner[2] AS y, count(*)::INT AS n_segments, sum(list_distance(a, b)) AS perimeter
FROM links JOIN corners USING (unit_fips, a) WHERE a < b
GROUP BY unit_fips, corner
