-- The regions and days with more than one raw row.
SELECT geoid, date, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports, max(report_id) AS latest_report_id,
       count(DISTINCT [cases, deaths]) > 1 AS conflicting, min(cases) AS min_cases, max(cases) AS max_cases
FROM keyed_county_reports
GROUP BY geoid, date HAVING count(*) > 1
