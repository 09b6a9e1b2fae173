-- The per-head series of the ten highest scores per target and measure.
WITH scores AS (
    SELECT geo_level, target, geoid, pop, unnest(['week_sum', 'week_growth']) AS measure,
           unnest(CASE WHEN coalesce(pop, 0) = 0 THEN [0e0, 0e0]
                       WHEN week_before = 0 THEN [last_week * 1e3 / pop, last_week * 1e5 / pop]
                       ELSE [last_week * 1e3 / pop, (last_week - week_before) * 1e2 / week_before] END) AS score
    FROM weekly_sums WHERE geo_level = 'county'
), leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY target, measure ORDER BY score DESC, geoid))::INT AS rank
    FROM scores QUALIFY rank <= 10
)
SELECT target, measure, geoid, date, rank, score, daily * 1e3 / nullif(pop, 0) AS value,
       CASE WHEN count(value) OVER recent = 7 THEN avg(value) OVER recent END AS moving_avg
FROM leaders JOIN all_counts USING (geo_level, target, geoid)
WINDOW recent AS (PARTITION BY target, measure, geoid ORDER BY date ROWS 6 PRECEDING)
