-- Each unit's distinct member codes.
SELECT DISTINCT unit_fips, replaces_members, unnest(members) AS fips FROM reporting_units
