-- The standing county reports with zero-padded codes.
WITH coded AS (
    SELECT *, CASE WHEN fips BETWEEN 0 AND 1e15 THEN round_even(fips, 0)::BIGINT::VARCHAR END AS code
    FROM standing_county_reports
)
SELECT geoid, date, report_id, state, county, lpad(code, (max(length(code)) OVER ())::INT, '0') AS fips, cases, deaths
FROM coded
