-- Three statistics, each fed its own results for 14 steps.
WITH RECURSIVE histories AS (
    SELECT unnest(['last', 'median', 'mean_7']) AS method, geoid, 0 AS step,
           list(new_cases::DOUBLE ORDER BY pos) FILTER (WHERE new_cases IS NOT NULL) AS history
    FROM dense_panel GROUP BY geoid
    UNION ALL
    SELECT method, geoid, step + 1, list_append(history, CASE method
        WHEN 'last' THEN history[-1] WHEN 'median' THEN list_median(history) ELSE list_avg(history[-7:]) END)
    FROM histories WHERE step < 14
)
SELECT method, geoid, step, date, CASE WHEN history[-1] < 0 THEN 0 ELSE history[-1] END AS yhat
FROM histories JOIN days_ahead USING (step)
