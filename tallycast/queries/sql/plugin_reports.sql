-- Maps and top tens of each county's highest daily count in the last 14 dates.
WITH counts AS (
    SELECT * FROM all_counts WHERE geo_level = 'county'
), scores AS (
    SELECT target, geoid, max(as_of) AS as_of, max(daily) FILTER (WHERE age < 14) AS score FROM counts GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY score DESC NULLS LAST, geoid)::INT AS rank FROM scores
)
SELECT 'top' AS report, target, geoid, date, score, rank, daily::DOUBLE AS value
FROM ranked JOIN counts USING (target, geoid) WHERE rank <= 10
UNION ALL
SELECT 'map', target, geoid, as_of, score, NULL, score * 1e5 / nullif(pop, 0)
FROM scores JOIN county_dimension USING (geoid) WHERE has_geometry
