-- The county history with the feed laid over it.
WITH changes AS (
    SELECT geoid, date, cases, deaths, fips::BIGINT::VARCHAR AS digits,
           (SELECT coalesce(max(length(fips)), 0) FROM load_county_reports) AS width
    FROM stream_feed_files
), padded AS (
    SELECT *, lpad(digits, greatest(width, length(digits))::INT, '0') AS fips FROM changes
)
SELECT geoid, date, c.fips, c.cases, c.deaths,
       CASE WHEN s.report_id IS NULL THEN 'inserted'
            WHEN c.fips IS DISTINCT FROM s.fips OR c.cases <> s.cases OR c.deaths IS DISTINCT FROM s.deaths THEN 'updated'
            ELSE 'confirmed' END AS action
FROM padded c LEFT JOIN load_county_reports s USING (geoid, date)
UNION ALL
SELECT geoid, date, fips, cases, deaths, 'kept' FROM load_county_reports ANTI JOIN changes USING (geoid, date)
