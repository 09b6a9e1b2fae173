-- The ten lowest and ten highest mean absolute percent errors of the last fold.
WITH scores AS (
    SELECT unnest(['best', 'worst']) AS side, geoid, avg(abs_perc_error) AS mape, count(*)::INT AS n_cells
    FROM backtest_cell_errors
    WHERE abs_perc_error IS NOT NULL AND fold = (SELECT max(fold) FROM naive_backtest)
    GROUP BY geoid
)
SELECT side, (row_number() OVER extremity)::INT AS rank, geoid, mape, n_cells FROM scores
WINDOW extremity AS (PARTITION BY side ORDER BY round(mape, 6) * CASE side WHEN 'best' THEN 1 ELSE -1 END, geoid)
QUALIFY rank <= 10
