-- The features of both levels with one row per target; age counts dates back from the level's last.
WITH levels AS (
    SELECT 'county' AS geo_level, * EXCLUDE (state) FROM county_features
    UNION ALL
    SELECT 'state', * FROM state_features
), aged AS (
    SELECT *, max(pos) OVER level - pos AS age, max(date) OVER level AS as_of
    FROM levels WINDOW level AS (PARTITION BY geo_level)
)
SELECT geo_level, geoid, date, age, as_of, unnest(['cases', 'deaths']) AS target, unnest([cases, deaths]) AS total,
       unnest([new_cases, new_deaths]) AS daily
FROM aged
