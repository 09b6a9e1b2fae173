-- Last week per head, and its change from the week before.
SELECT geo_level, target, unnest(['week_sum', 'week_growth']) AS measure, geoid, as_of,
       unnest([last_week * per / nullif(pop, 0),
               (last_week - week_before) * 1e2 / coalesce(nullif(week_before, 0), 1)]) AS value
FROM weekly_sums WHERE has_geometry
