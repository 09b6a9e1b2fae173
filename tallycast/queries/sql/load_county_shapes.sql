-- The county shapes with numeric inner points and checked rings.
SELECT geoid AS fips, statefp, name, aland, awater,
       CASE WHEN isfinite(try_cast(intptlat AS DOUBLE)) THEN try_cast(intptlat AS DOUBLE) END AS lat,
       CASE WHEN isfinite(try_cast(intptlon AS DOUBLE)) THEN try_cast(intptlon AS DOUBLE) END AS lon,
       coalesce(len(geometry), 0)::INT AS n_rings,
       coalesce(len(flatten(geometry)), 0)::INT AS n_points,
       CASE WHEN n_rings = 0 THEN 'missing'
            WHEN len([1 FOR ring IN geometry IF len(ring) >= 4 AND ring[1] = ring[-1]]) = n_rings
             AND len([1 FOR p IN flatten(geometry) IF abs(p.x) <= 180 AND abs(p.y) <= 90]) = n_points THEN 'ok'
            ELSE 'invalid' END AS geometry_status
FROM county_shapes
