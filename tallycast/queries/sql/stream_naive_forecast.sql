-- The mean increase per calendar day, not below 0, for the 7 days after each region's latest report.
WITH ends AS (
    SELECT geoid, max(date) AS latest, unnest(range(1, 8))::INT AS step,
           (arg_max(cases, date) - arg_min(cases, date)) / nullif(max(date) - min(date), 0) AS increase
    FROM standing_county_reports GROUP BY geoid
)
SELECT geoid, step, latest + step AS date, CASE WHEN increase < 0 THEN 0 ELSE increase END AS yhat FROM ends
