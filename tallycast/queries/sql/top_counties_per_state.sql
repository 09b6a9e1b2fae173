-- The ten highest weekly rates per state, and the state's own.
SELECT state, (row_number() OVER (in_state ORDER BY week_per_1000 DESC, geoid))::INT AS rank, geoid, week_sum,
       week_per_1000, 1e3 * sum(week_sum) OVER in_state / sum(pop) OVER in_state AS state_per_1000
FROM weekly_growth_history JOIN county_dimension USING (geoid) JOIN county_dates USING (date)
WHERE age = 0 AND pop <> 0
WINDOW in_state AS (PARTITION BY state)
QUALIFY rank <= 10
