-- The least-squares line through each region's daily cases, extended by 7 days.
WITH lines AS (
    SELECT geoid, avg(new_cases) AS level, regr_avgx(new_cases, julian(date)) AS centre,
           CASE WHEN count(new_cases) = 1 THEN 0 ELSE regr_slope(new_cases, julian(date)) END AS slope
    FROM dense_panel GROUP BY geoid
)
SELECT geoid, step, date, slope, level + slope * (julian(date) - centre) AS yhat FROM lines JOIN days_ahead ON step <= 7
