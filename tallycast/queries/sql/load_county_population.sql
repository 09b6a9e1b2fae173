-- One population per county code.
SELECT fips, pop, response_id FROM latest_populations WHERE geo_level = 'county'
