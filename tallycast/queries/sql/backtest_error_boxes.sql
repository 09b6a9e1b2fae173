-- Quartiles and whiskers per metric and date.
WITH boxes AS (
    SELECT metric, date, count(*) AS n, quantile_cont(error, 0.25) AS q1, quantile_cont(error, 0.5) AS median,
           quantile_cont(error, 0.75) AS q3
    FROM errors_by_metric WHERE error IS NOT NULL GROUP BY ALL
)
SELECT boxes.*, least(q1, min(error) FILTER (WHERE error >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(error) FILTER (WHERE error <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM boxes JOIN errors_by_metric USING (metric, date)
GROUP BY boxes.metric, boxes.date, n, q1, median, q3
