-- The 30 days after the county panel's last date.
SELECT step::INT AS step, (SELECT max(date) FROM county_dates) + step::INT AS date FROM range(1, 31) steps(step)
