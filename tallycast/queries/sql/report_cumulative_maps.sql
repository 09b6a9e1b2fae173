-- Counts per head on each level's last date.
WITH reports AS (
    SELECT 'county' AS geo_level, geoid, date, cases, deaths FROM load_county_reports
    UNION ALL
    SELECT 'state', geoid, date, cases, deaths FROM load_state_reports
), drawable AS (
    SELECT * FROM all_regions JOIN (SELECT geo_level, max(date) AS date FROM reports GROUP BY ALL) USING (geo_level)
    WHERE has_geometry
)
SELECT geo_level, unnest(['cases', 'deaths']) AS target, geoid, date AS as_of,
       unnest([cases, deaths]) * per / nullif(pop, 0) AS value
FROM drawable LEFT JOIN reports USING (geo_level, geoid, date)
