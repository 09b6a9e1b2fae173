-- Every reporting region on every panel date, with its report if it has one.
SELECT geoid, date, pos, report_id IS NOT NULL AS reported, cases, deaths
FROM (SELECT * FROM (SELECT DISTINCT geoid FROM load_county_reports) JOIN county_dates ON true)
LEFT JOIN load_county_reports USING (geoid, date)
