-- Trailing means over 7 full cells.
SELECT geoid, date,
       CASE WHEN count(new_cases) OVER recent = 7 THEN avg(new_cases) OVER recent END AS cases_avg,
       CASE WHEN count(new_deaths) OVER recent = 7 THEN avg(new_deaths) OVER recent END AS deaths_avg
FROM dense_panel WINDOW recent AS (PARTITION BY geoid ORDER BY pos ROWS 6 PRECEDING)
