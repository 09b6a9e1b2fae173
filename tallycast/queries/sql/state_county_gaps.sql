-- The sums of the counties' standing reports beside each state's own.
WITH sums AS (
    SELECT state, date, count(*) AS n_counties, sum(cases)::BIGINT AS county_cases, sum(deaths)::BIGINT AS county_deaths
    FROM load_county_reports
    GROUP BY state, date
), own AS (SELECT geoid AS state, date, cases AS state_cases, deaths AS state_deaths FROM load_state_reports)
SELECT state, date, coalesce(n_counties, 0) AS n_counties, county_cases, county_deaths, state_cases, state_deaths,
       state_cases - county_cases AS cases_gap, state_deaths - county_deaths AS deaths_gap
FROM sums FULL JOIN own USING (state, date)
