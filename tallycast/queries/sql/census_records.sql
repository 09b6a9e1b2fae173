-- Every record of the usable answers, read by its own header, and whether it is kept.
WITH records AS (
    SELECT geo_level, response_id, cells[1] AS header, unnest(cells[2:]) AS record,
           unnest(range(len(cells) - 1)) AS record_no
    FROM census_answers WHERE usable
)
SELECT *, record[list_position(header, 'POP')] AS pop, record[list_position(header, 'state')] AS state,
       CASE WHEN geo_level = 'county' THEN record[list_position(header, 'county')] ELSE '' END AS county,
       coalesce(regexp_full_match(pop, '\d{1,15}') AND regexp_full_match(state, '\d{1,15}')
                AND (geo_level = 'state' OR regexp_full_match(county, '\d{1,15}')), false) AS kept
FROM records
