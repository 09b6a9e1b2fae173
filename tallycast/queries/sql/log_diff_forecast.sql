-- The first week of the saved run's forecast.
SELECT geoid, step, date, drift, yhat FROM save_and_restore_run WHERE step <= 7
