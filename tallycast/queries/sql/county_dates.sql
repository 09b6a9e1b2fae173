-- The county panel's dates, numbered from the oldest (pos) and from the newest (age).
SELECT date, (row_number() OVER (ORDER BY date) - 1)::INT AS pos, (row_number() OVER (ORDER BY date DESC) - 1)::INT AS age
FROM load_county_reports GROUP BY date
