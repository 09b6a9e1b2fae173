-- Each test cell beside the forecasts of the mean, the line and the line with a weekly pattern.
WITH training AS (
    SELECT fold, geoid, y, date - max(date) OVER (PARTITION BY fold, geoid) AS t FROM expanding_folds WHERE role = 'train'
), models (model, period) AS (
    VALUES ('trend', 1), ('seasonal', 7)
), groups AS (
    SELECT model, fold, geoid, (t % period + period) % period AS phase, avg(y) AS level, regr_avgx(y, t) AS centre,
           regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy
    FROM training JOIN models ON y IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT *, coalesce(sum(sxy) OVER series / nullif(sum(sxx) OVER series, 0), 0) AS slope
    FROM groups WINDOW series AS (PARTITION BY model, fold, geoid)
)
SELECT 'naive' AS model, geoid, step, y, yhat FROM naive_backtest
UNION ALL
SELECT model, geoid, step, y, level + slope * (step - centre)
FROM (SELECT *, step % period AS phase FROM naive_backtest JOIN models ON true)
LEFT JOIN lines USING (model, fold, geoid, phase)
