-- Each standing report minus the region's previous one.
SELECT geoid, date, lag(date) OVER region AS prev_date,
       cases - lag(cases) OVER region AS new_cases, deaths - lag(deaths) OVER region AS new_deaths
FROM standing_county_reports WINDOW region AS (PARTITION BY geoid ORDER BY date)
