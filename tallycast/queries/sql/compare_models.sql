-- Errors per model and step.
SELECT model, step, count(y - yhat) AS n_cells, avg((y - yhat) ^ 2) AS mse, avg(abs(y - yhat)) AS mae,
       avg(100 * abs(y - yhat) / abs(nullif(y, 0))) AS mape
FROM rival_backtests GROUP BY ALL
