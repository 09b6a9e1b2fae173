-- The drawable regions inside the mainland window.
SELECT geo_level, geoid, fips, lat, lon, pop FROM all_regions
WHERE has_geometry AND lon BETWEEN -127 AND -66 AND lat BETWEEN 23 AND 50
