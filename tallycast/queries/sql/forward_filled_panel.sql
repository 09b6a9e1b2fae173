-- The county grid with holes carried forward, and its differences.
WITH filled AS (
    SELECT geoid, date, coalesce(last_value(cases IGNORE NULLS) OVER so_far, 0) AS cases,
           coalesce(last_value(deaths IGNORE NULLS) OVER so_far, 0) AS deaths
    FROM county_grid WINDOW so_far AS (PARTITION BY geoid ORDER BY date)
)
SELECT *, cases - lag(cases) OVER region AS new_cases, deaths - lag(deaths) OVER region AS new_deaths
FROM filled WINDOW region AS (PARTITION BY geoid ORDER BY date)
