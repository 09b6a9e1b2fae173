-- One row per test cell and metric.
SELECT fold, date, unnest(['sq_error', 'perc_error', 'abs_perc_error']) AS metric,
       unnest([sq_error, perc_error, abs_perc_error]) AS error
FROM backtest_cell_errors
