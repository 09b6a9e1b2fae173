-- Closing totals, sums and growth per calendar week.
WITH totals AS (
    SELECT geoid, date_trunc('week', date)::DATE AS week_start, arg_max(cases, date) AS total
    FROM standing_county_reports GROUP BY ALL
), sums AS (
    SELECT this.*, this.total - earlier.total AS week_sum
    FROM totals this LEFT JOIN totals earlier ON earlier.geoid = this.geoid AND earlier.week_start = this.week_start - 7
)
SELECT this.*,
       (this.week_sum - earlier.week_sum) * 1e2 / CASE earlier.week_sum WHEN 0 THEN 1 ELSE earlier.week_sum END AS growth
FROM sums this LEFT JOIN sums earlier ON earlier.geoid = this.geoid AND earlier.week_start = this.week_start - 7
