-- The last valid feed line per region and day.
SELECT state || ', ' || county AS geoid, date, line_id, file_name, fips, cases, deaths
FROM ingest_feed_files
WHERE reason IS NULL AND county IS NOT NULL AND state IS NOT NULL
  AND state NOT IN (SELECT state FROM ignored_territories)
QUALIFY row_number() OVER (PARTITION BY geoid, date ORDER BY line_id DESC) = 1
