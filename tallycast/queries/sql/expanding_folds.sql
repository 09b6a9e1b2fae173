-- Five growing histories of daily cases, each ending in 7 test dates.
WITH ends AS (
    SELECT fold::INT AS fold, (fold + 1) * (n // 5) + least(fold + 1, n % 5) AS length
    FROM range(5) folds(fold) JOIN (SELECT count(*) AS n FROM county_dates) ON true
)
SELECT fold, geoid, date, CASE WHEN pos < length - 7 THEN 'train' ELSE 'test' END AS role, new_cases AS y
FROM county_features JOIN ends ON pos < length AND length > 7
