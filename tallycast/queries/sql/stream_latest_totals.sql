-- Each region's latest report and its cases per 1,000 people.
SELECT geoid, date, report_id, cases, deaths, cases * 1e3 / nullif(pop, 0) AS cases_per_1000
FROM latest_county_reports LEFT JOIN county_dimension USING (geoid)
