-- Exporting and melting changes nothing.
SELECT geoid, date, pos AS column_no, new_cases FROM dense_panel
