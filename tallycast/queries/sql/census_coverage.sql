-- How completely each wanted state's populations were delivered.
WITH wanted AS (
    SELECT fips[:2] AS state_code, count(*) AS n_shapes, count(is_unit) AS n_with_pop
    FROM merged_shapes LEFT JOIN unit_population USING (fips) WHERE fips[:2] <> '00' GROUP BY 1
)
SELECT wanted.*, count(usable) AS n_responses, count(*) FILTER (WHERE NOT usable) AS n_failed,
       CASE WHEN n_responses = 0 THEN 'absent' WHEN n_failed = n_responses THEN 'failed'
            WHEN n_with_pop < n_shapes THEN 'partial' ELSE 'complete' END AS status
FROM wanted LEFT JOIN census_answers USING (state_code)
GROUP BY wanted.state_code, n_shapes, n_with_pop
