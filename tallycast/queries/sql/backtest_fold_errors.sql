-- The mean of the daily mean errors per fold and metric.
WITH daily AS (
    SELECT fold, metric, date, avg(error) AS mean_error, count(*) AS cells, count(*) - count(error) AS undefined
    FROM errors_by_metric GROUP BY ALL
)
SELECT fold, metric, avg(mean_error) AS error, sum(cells)::BIGINT AS n_cells, sum(undefined)::BIGINT AS undefined_cells
FROM daily GROUP BY ALL
