-- Each fold's history and forecast, as the mean of all regions and for the most populous one.
WITH curves AS (
    SELECT geoid, fold, date, 'actual' AS kind, y::DOUBLE AS value FROM expanding_folds WHERE role = 'train'
    UNION ALL
    SELECT geoid, fold, date, 'forecast', yhat FROM naive_backtest
)
SELECT 'all' AS series, fold, date, kind, avg(value) AS value FROM curves GROUP BY ALL
UNION ALL
SELECT * FROM curves WHERE geoid = (SELECT geoid FROM county_dimension ORDER BY pop DESC NULLS LAST, geoid LIMIT 1)
