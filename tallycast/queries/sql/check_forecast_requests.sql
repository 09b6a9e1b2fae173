-- The first check that each request fails.
WITH judged AS (
    SELECT request_id, CASE
        WHEN coalesce(geo_level, '') NOT IN ('county', 'state') THEN 'geo_level'
        WHEN coalesce(target, '') NOT IN ('cases', 'deaths') THEN 'target'
        WHEN coalesce(n_forecast, 0) < 1 THEN 'n_forecast'
        WHEN len([1 FOR s IN ts_steps
                  IF s IN ('logtrans', 'first_diff', 'dropna', 'rate', 'smooth', 'naive', 'seasonal')])
             < len(ts_steps) THEN 'unknown_step'
        WHEN coalesce(ts_steps[-1], '') NOT IN ('naive', 'seasonal')
             OR list_has_any(ts_steps[:-2], ['naive', 'seasonal']) THEN 'model'
        WHEN list_has_any(ts_steps, ['rate', 'smooth']) THEN 'no_inverse'
    END AS reason
    FROM forecast_requests
)
SELECT request_id, reason IS NULL AS accepted, reason FROM judged
