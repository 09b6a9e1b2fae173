-- The raw row with the highest report_id per region and day.
SELECT * FROM keyed_county_reports
QUALIFY row_number() OVER (PARTITION BY geoid, date ORDER BY report_id DESC) = 1
