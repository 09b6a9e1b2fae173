-- The mean over counties per date, and its 7-date average.
SELECT target, date, count(daily) AS n_regions, avg(daily) AS value,
       CASE WHEN count(avg(daily)) OVER recent = 7 THEN avg(avg(daily)) OVER recent END AS moving_avg
FROM all_counts WHERE geo_level = 'county' GROUP BY target, date
WINDOW recent AS (PARTITION BY target ORDER BY date ROWS 6 PRECEDING)
