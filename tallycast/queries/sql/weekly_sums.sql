-- Each region's sums over the last 7 panel dates and the 7 before them.
SELECT geo_level, target, geoid, as_of, per, pop, has_geometry,
       coalesce(sum(daily) FILTER (WHERE age < 7), 0) AS last_week,
       coalesce(sum(daily) FILTER (WHERE age BETWEEN 7 AND 13), 0) AS week_before
FROM all_counts JOIN all_regions USING (geo_level, geoid) GROUP BY ALL
