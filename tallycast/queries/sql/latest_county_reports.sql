-- Each region's standing report with the latest date.
SELECT * FROM load_county_reports QUALIFY date = max(date) OVER (PARTITION BY geoid)
