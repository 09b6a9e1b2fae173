-- The standing reports summed per state and day.
SELECT state, date, count(*) AS n_regions, sum(cases)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       count(*) FILTER (WHERE epoch(published_at) >= epoch(date + 2)) AS n_late
FROM standing_county_reports GROUP BY state, date
