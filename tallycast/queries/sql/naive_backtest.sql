-- Each test cell beside the mean of its training values, not below 0.
WITH levels AS (
    SELECT fold, geoid, avg(y) AS level FROM expanding_folds WHERE role = 'train' GROUP BY ALL
)
SELECT fold, geoid, (row_number() OVER (PARTITION BY fold, geoid ORDER BY date))::INT AS step, date, y,
       CASE WHEN level < 0 THEN 0 ELSE level END AS yhat
FROM expanding_folds JOIN levels USING (fold, geoid) WHERE role = 'test'
