-- Each region's best model, refitted on its whole history.
WITH models (model, preference, period) AS (
    VALUES ('naive', 1, 1), ('trend', 2, 1), ('seasonal', 3, 7)
), scores AS (
    SELECT geoid, model, avg((y - yhat) ^ 2) AS mse, min(mse) OVER (PARTITION BY geoid) AS lowest
    FROM (SELECT geoid, model FROM county_dimension JOIN models ON true) LEFT JOIN rival_backtests USING (geoid, model)
    GROUP BY geoid, model
), chosen AS (
    SELECT * FROM scores JOIN models USING (model)
    QUALIFY row_number() OVER (
        PARTITION BY geoid ORDER BY mse <= lowest + 1e-9 * (1 + lowest) DESC NULLS LAST, preference) = 1
), history AS (
    SELECT geoid, period, new_cases AS y, date - (SELECT max(date) FROM county_dates) AS t
    FROM county_features JOIN chosen USING (geoid) WHERE new_cases IS NOT NULL
), groups AS (
    SELECT geoid, (t % period + period) % period AS phase, avg(y) AS level, avg(t) AS centre,
           regr_sxx(y, t) AS sxx, regr_sxy(y, t) AS sxy
    FROM history GROUP BY ALL
), lines AS (
    SELECT *, coalesce(sum(sxy) OVER series / nullif(sum(sxx) OVER series, 0), 0) AS slope
    FROM groups WINDOW series AS (PARTITION BY geoid)
)
SELECT geoid, step, date, model, mse,
       CASE WHEN model <> 'naive' THEN level + slope * (step - centre) WHEN level < 0 THEN 0 ELSE level END AS yhat
FROM (SELECT *, step % period AS phase FROM chosen JOIN days_ahead ON step <= 7) LEFT JOIN lines USING (geoid, phase)
