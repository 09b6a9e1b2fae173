-- The 18 data sets in one layout.
SELECT concat_ws('_', 'top', target, measure) AS report, geoid, date, value, moving_avg, rank FROM report_top_counties
UNION ALL
SELECT concat_ws('_', geo_level, target, 'total'), geoid, as_of, value, NULL, NULL FROM report_cumulative_maps
UNION ALL
SELECT concat_ws('_', geo_level, target, measure), geoid, as_of, value, NULL, NULL FROM report_weekly_maps
UNION ALL
SELECT 'mean_' || target, 'all', date, value, moving_avg, NULL FROM report_mean_series
