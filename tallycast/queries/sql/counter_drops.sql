-- Negative differences and their causes.
WITH cells AS (
    SELECT geoid, date, p.reported, unnest(['cases', 'deaths']) AS target, unnest([p.cases, p.deaths]) AS filled,
           unnest([new_cases, new_deaths]) AS difference, unnest([g.cases, g.deaths]) AS as_reported
    FROM dense_panel p JOIN county_grid g USING (geoid, date)
)
SELECT target, geoid, cells.date, difference, filled - difference AS previous,
       CASE WHEN cells.date > latest.date THEN 'ended' WHEN NOT reported THEN 'hole'
            WHEN as_reported IS NULL THEN 'null_value' ELSE 'correction' END AS cause
FROM cells JOIN latest_county_reports latest USING (geoid)
WHERE difference < 0
