-- The cells in which a panel rebuilt after the feed differs from the one before it.
WITH grid AS (
    SELECT geoid, unnest((SELECT list(DISTINCT date) FROM upsert_feed)) AS date FROM upsert_feed GROUP BY geoid
), filled AS (
    SELECT geoid, date, coalesce(cases, 0) AS cases, coalesce(deaths, 0) AS deaths
    FROM grid LEFT JOIN upsert_feed USING (geoid, date)
), differing AS (
    SELECT *, cases - lag(cases) OVER region AS new_cases, deaths - lag(deaths) OVER region AS new_deaths
    FROM filled WINDOW region AS (PARTITION BY geoid ORDER BY date)
    EXCEPT
    SELECT geoid, date, cases, deaths, new_cases, new_deaths FROM dense_panel
)
SELECT differing.*, CASE WHEN old.pos IS NULL THEN 'added' ELSE 'changed' END AS change
FROM differing LEFT JOIN dense_panel old USING (geoid, date)
