-- The population answers of both levels as lists of lists, and whether each is usable.
WITH bodies AS (
    SELECT 'county' AS geo_level, ['POP', 'state', 'county'] AS wanted, response_id, state_code, body FROM county_census
    UNION ALL
    SELECT 'state', ['POP', 'state'], response_id, NULL, body FROM state_census
), parsed AS (
    SELECT *, from_json(CASE WHEN json_valid(body) THEN body END, '[["VARCHAR"]]') AS cells FROM bodies
)
SELECT *, coalesce(list_count(cells) = len(cells) AND list_has_all(cells[1], wanted), false) AS usable FROM parsed
