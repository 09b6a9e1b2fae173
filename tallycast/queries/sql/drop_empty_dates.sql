-- Both county panels without the dates on which all their regions are null.
SELECT * FROM (
    SELECT 'observed' AS panel, geoid, date, new_cases FROM dense_panel
    UNION ALL
    SELECT 'aligned', geoid, date, new_cases FROM county_features
) QUALIFY count(new_cases) OVER (PARTITION BY panel, date) > 0
