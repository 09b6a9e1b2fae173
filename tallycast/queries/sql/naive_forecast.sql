-- The mean scaled daily count, not below 0, for 7 days.
WITH levels AS (
    SELECT target, geoid, avg(daily) * 1e3 / nullif(pop, 0) * 1e3 / nullif(aland, 0) AS level
    FROM all_counts JOIN county_dimension USING (geoid) WHERE geo_level = 'county' GROUP BY target, geoid, pop, aland
)
SELECT target, geoid, step, date, CASE WHEN level < 0 THEN 0 ELSE level END AS yhat
FROM levels JOIN days_ahead ON step <= 7
