-- The raw county rows that have a region outside the ignored territories.
SELECT state || ', ' || county AS geoid, *
FROM county_reports
WHERE county IS NOT NULL AND state IS NOT NULL AND state NOT IN (SELECT state FROM ignored_territories)
