-- The latest kept record per level and padded code.
WITH padded AS (
    SELECT *, lpad(state, (max(length(state)) OVER level)::INT, '0')
              || lpad(county, (max(length(county)) OVER level)::INT, '0') AS fips
    FROM census_records WHERE kept
    WINDOW level AS (PARTITION BY geo_level)
)
SELECT geo_level, fips, pop::BIGINT AS pop, response_id FROM padded
QUALIFY row_number() OVER (PARTITION BY geo_level, fips ORDER BY response_id DESC, record_no DESC) = 1
