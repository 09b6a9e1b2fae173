-- Every feed line, typed or with the first check that it fails.
WITH split AS (
    SELECT line_id, file_name,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),){6}') AS complete,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM feed_lines
    WHERE line NOT IN ('', 'date,county,state,fips,cases,deaths')
), judged AS (
    SELECT *, CASE
        WHEN NOT complete THEN 'fields'
        WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d') OR f[1] LIKE '0000%'
             OR try_cast(f[1] AS DATE) IS NULL THEN 'date'
        WHEN NOT regexp_full_match(f[4], '\d{1,15}(\.0)?') THEN 'fips'
        WHEN f[5] IS NULL OR NOT regexp_full_match(f[5], '\d{1,18}') THEN 'cases'
        WHEN NOT regexp_full_match(f[6], '\d{1,18}') THEN 'deaths'
    END AS reason, CASE WHEN reason IS NULL THEN f END AS v
    FROM split
)
SELECT line_id, file_name, v[1]::DATE AS date, v[2] AS county, v[3] AS state,
       v[4]::DOUBLE AS fips, v[5]::BIGINT AS cases, v[6]::BIGINT AS deaths, reason
FROM judged
