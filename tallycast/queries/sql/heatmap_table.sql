-- History and forecast, with regions numbered by their latest daily cases.
WITH places AS (
    SELECT geoid, row_number() OVER (ORDER BY new_cases DESC NULLS LAST, geoid) AS row_no
    FROM dense_panel JOIN county_dates USING (pos) WHERE age = 0
)
SELECT geoid, date, row_no, is_forecast, value, log10(CASE WHEN value < 1 THEN 1 ELSE value END) AS intensity
FROM (
    SELECT geoid, date, false AS is_forecast, new_cases::DOUBLE AS value FROM dense_panel
    UNION ALL
    SELECT geoid, date, true, yhat FROM trend_weekday_forecast
) JOIN places USING (geoid)
