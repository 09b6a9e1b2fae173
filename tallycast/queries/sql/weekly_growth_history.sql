-- Weekly sums and growth as of every date.
SELECT geoid, date,
       coalesce(sum(new_cases) OVER (region ROWS 6 PRECEDING), 0)::BIGINT AS week_sum,
       coalesce(sum(new_cases) OVER (region ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0)::BIGINT AS prev_sum,
       week_sum * 1e3 / nullif(pop, 0) AS week_per_1000,
       (week_sum - prev_sum) * 1e2 / coalesce(nullif(prev_sum, 0), 1) AS growth
FROM county_features JOIN county_dimension USING (geoid)
WINDOW region AS (PARTITION BY geoid ORDER BY pos)
