-- Summed daily forecasts on the forward-filled panel.
WITH summed AS (
    SELECT geoid, step AS horizon, date,
           CASE WHEN yhat IS NOT NULL THEN sum(yhat) OVER (PARTITION BY geoid ORDER BY step) END AS added
    FROM weekday_forecasts WHERE fill = 'forward'
), latest AS (
    SELECT geoid, arg_max(cases, date) AS cases FROM forward_filled_panel GROUP BY geoid
)
SELECT summed.*, added + cases AS total, total * 1000 / nullif(pop, 0) AS total_per_1000
FROM summed JOIN latest USING (geoid) JOIN county_dimension USING (geoid)
WHERE horizon IN (1, 3, 7, 30)
