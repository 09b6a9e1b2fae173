-- Three errors per test cell.
SELECT *, (y - yhat) ^ 2 AS sq_error, (y - yhat) * 100 / nullif(y, 0) AS perc_error, abs(perc_error) AS abs_perc_error
FROM naive_backtest
