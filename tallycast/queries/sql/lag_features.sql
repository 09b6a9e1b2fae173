-- Daily cases by role and lag, for a horizon of 7.
WITH cells AS (
    SELECT geoid, date, pos, age, new_cases AS value FROM dense_panel JOIN county_dates USING (date, pos)
    WHERE pos + age >= 7
)
SELECT geoid, 'train' AS role, age - 7 AS slot, date, value FROM cells WHERE age >= 7
UNION ALL
SELECT geoid, 'label', 7 - age, date, value FROM cells WHERE age < 7
UNION ALL
SELECT geoid, 'predict', age, date, value FROM cells WHERE pos >= 7
