-- The states' dense panel aligned to the state dimension and scaled.
WITH dates AS (
    SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS pos FROM load_state_reports GROUP BY date
), filled AS (
    SELECT geoid, date, pos, pop, aland, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
    FROM (SELECT * FROM state_dimension JOIN dates ON true) LEFT JOIN load_state_reports USING (geoid, date)
)
SELECT geoid, date, pos, cases, deaths,
       cases - lag(cases) OVER region AS new_cases, deaths - lag(deaths) OVER region AS new_deaths,
       new_cases * 1e3 / nullif(pop, 0) * 1e3 / nullif(aland, 0) AS scaled_cases,
       new_deaths * 1e3 / nullif(pop, 0) * 1e3 / nullif(aland, 0) AS scaled_deaths
FROM filled WINDOW region AS (PARTITION BY geoid ORDER BY pos)
