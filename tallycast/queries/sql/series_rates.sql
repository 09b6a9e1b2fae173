-- Differences and rates of the cumulative cases.
SELECT geoid, date, cases - lag(cases, 7) OVER region AS diff_7, diff_7 / 7 AS rate_7,
       (cases - 2 * lag(cases, 7) OVER region + lag(cases, 14) OVER region) / 49 AS rate_7_order_2,
       cases - lead(cases) OVER region AS reverse_diff_1, (cases - lead(cases, 7) OVER region) / 7 AS reverse_rate_7
FROM dense_panel WINDOW region AS (PARTITION BY geoid ORDER BY pos)
