-- The daily cases convolved with a Gaussian kernel of sigma 2, mirrored at the ends.
WITH kernel AS (
    SELECT k, exp(-k * k / 8) / sum(exp(-k * k / 8)) OVER () AS weight FROM range(-8, 9) offsets(k)
), taps AS (
    SELECT date, weight, 2 * (pos + age) AS period, ((pos - 1 + k) % period + period) % period AS phase,
           least(phase, period - 1 - phase) + 1 AS source
    FROM county_dates JOIN kernel ON pos > 0
)
SELECT geoid, taps.date, sum(weight * new_cases) AS smoothed FROM taps JOIN dense_panel ON pos = source GROUP BY ALL
