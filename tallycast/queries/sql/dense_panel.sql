-- The county grid with holes as 0, and its differences.
WITH filled AS (
    SELECT * REPLACE (coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths) FROM county_grid
)
SELECT *, cases - lag(cases) OVER region AS new_cases, deaths - lag(deaths) OVER region AS new_deaths
FROM filled WINDOW region AS (PARTITION BY geoid ORDER BY pos)
