-- Each region from its first day with more than 10 new cases.
SELECT geoid, date, pos - min(pos) FILTER (WHERE new_cases > 10) OVER (PARTITION BY geoid) AS day_no, new_cases
FROM dense_panel QUALIFY day_no >= 0
