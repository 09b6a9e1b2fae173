-- Scaled history and mean forecast, and both as counts.
SELECT geoid, date, kind, scaled, scaled * aland / 1000 * pop / 1000 AS value
FROM (
    SELECT geoid, date, 'actual' AS kind, scaled_cases AS scaled FROM county_features
    UNION ALL
    SELECT geoid, date, 'forecast', yhat FROM naive_forecast WHERE target = 'cases'
) JOIN county_dimension USING (geoid)
