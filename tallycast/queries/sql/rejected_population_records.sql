-- The county answers and records that aren't used.
SELECT response_id, NULL::INT AS record_no, 'unusable_answer' AS reason, body AS text
FROM census_answers WHERE geo_level = 'county' AND NOT usable
UNION ALL
SELECT response_id, record_no::INT, 'bad_record', to_json(record)::VARCHAR
FROM census_records WHERE geo_level = 'county' AND NOT kept
