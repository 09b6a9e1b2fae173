-- The standing state reports with zero-padded codes.
WITH coded AS (
    SELECT *, CASE WHEN fips BETWEEN 0 AND 1e15 THEN round_even(fips, 0)::BIGINT::VARCHAR END AS code
    FROM state_reports
    WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM ignored_territories)
    QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY report_id DESC) = 1
)
SELECT state AS geoid, date, report_id, lpad(code, (max(length(code)) OVER ())::INT, '0') AS fips, cases, deaths
FROM coded
