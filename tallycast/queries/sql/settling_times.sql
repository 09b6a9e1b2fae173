-- The standing county reports per state and number of days that they came out after their date.
WITH settled AS (
    SELECT arg_max(state, report_id) AS state,
           ((arg_max(published_at, report_id) AT TIME ZONE 'UTC')::DATE - date)::INT AS delay_days,
           arg_max(cases, report_id) <> arg_min(cases, report_id) AS revised
    FROM keyed_county_reports
    GROUP BY geoid, date
)
SELECT state, delay_days, count(*) AS n_settled, count(*) FILTER (revised) AS n_revised,
       sum(count(*)) OVER (PARTITION BY state ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY state)
           AS share_settled
FROM settled
GROUP BY state, delay_days
