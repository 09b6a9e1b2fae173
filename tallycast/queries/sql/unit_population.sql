-- The county populations plus one summed row per unit.
SELECT unit_fips AS fips, coalesce(sum(pop), 0)::BIGINT AS pop, true AS is_unit, count(pop)::INT AS n_members
FROM reporting_units LEFT JOIN unit_members USING (unit_fips) LEFT JOIN load_county_population USING (fips)
GROUP BY unit_fips
UNION ALL
SELECT fips, pop, false, 0 FROM load_county_population WHERE fips NOT IN (SELECT unit_fips FROM reporting_units)
