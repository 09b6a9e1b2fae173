-- A week of the line with a weekly pattern, on the zero-filled panel.
SELECT geoid, step, date, slope, yhat FROM weekday_forecasts WHERE fill = 'zero' AND step <= 7
