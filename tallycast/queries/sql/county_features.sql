-- The dense panel aligned to the county dimension and scaled.
WITH aligned AS (
    SELECT geoid, date, pos, cases, deaths, new_cases, new_deaths FROM dense_panel
    UNION ALL
    SELECT geoid, date, pos, 0, 0, 0, 0 FROM county_dimension JOIN county_dates ON true
    WHERE geoid NOT IN (SELECT geoid FROM load_county_reports)
)
SELECT geoid, date, pos, state, cases, deaths, new_cases, new_deaths,
       new_cases * 1e3 / nullif(pop, 0) * 1e3 / nullif(aland, 0) AS scaled_cases,
       new_deaths * 1e3 / nullif(pop, 0) * 1e3 / nullif(aland, 0) AS scaled_deaths
FROM aligned JOIN county_dimension USING (geoid)
