-- Cumulative cases continued for 30 days at their mean growth on the log scale.
WITH logs AS (
    SELECT geoid, pos, ln(1 + CASE WHEN cases >= 0 THEN cases END) AS z,
           z - lag(z) OVER (PARTITION BY geoid ORDER BY pos) AS change
    FROM county_features
), fitted AS (
    SELECT geoid, arg_max_null(z, pos) AS last_z, CASE WHEN avg(change) < 0 THEN 0 ELSE avg(change) END AS drift
    FROM logs GROUP BY geoid
)
SELECT geoid, step, date, pop, last_z, drift, round_even(exp(coalesce(last_z, 0) + step * drift) - 1, 0) AS yhat
FROM fitted JOIN county_dimension USING (geoid) JOIN days_ahead ON step <= 30
