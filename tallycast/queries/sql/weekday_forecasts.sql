-- For both ways of filling holes: one level per weekday and a common slope, extended by 30 days.
WITH cells AS (
    SELECT 'zero' AS fill, geoid, date, new_cases AS y FROM dense_panel
    UNION ALL
    SELECT 'forward', geoid, date, new_cases FROM forward_filled_panel
), weekdays AS (
    SELECT fill, geoid, isodow(date) AS day, avg(y) AS level, regr_avgx(y, julian(date)) AS centre,
           regr_sxx(y, julian(date)) AS sxx, regr_sxy(y, julian(date)) AS sxy
    FROM cells GROUP BY ALL
), slopes AS (
    SELECT fill, geoid, CASE WHEN sum(sxx) = 0 THEN 0 ELSE sum(sxy) / sum(sxx) END AS slope FROM weekdays GROUP BY ALL
)
SELECT fill, geoid, step, date, slope, level + slope * (julian(date) - centre) AS yhat
FROM (SELECT *, isodow(date) AS day FROM slopes JOIN days_ahead ON step <= 30)
LEFT JOIN weekdays USING (fill, geoid, day)
