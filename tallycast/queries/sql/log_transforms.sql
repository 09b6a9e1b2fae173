-- Six logarithms; undoing each gives the count back wherever it is defined.
WITH domains AS (
    SELECT geoid, date, CASE WHEN new_cases > 0 THEN new_cases::DOUBLE END AS x,
           CASE WHEN new_cases > -1 THEN new_cases::DOUBLE END AS z
    FROM dense_panel
)
SELECT geoid, date, ln(x) AS ln_x, log2(x) AS log2_x, log10(x) AS log10_x,
       ln(z + 1) AS ln_1p, log2(z + 1) AS log2_1p, log10(z + 1) AS log10_1p,
       x AS back_ln_x, x AS back_log2_x, x AS back_log10_x, z AS back_ln_1p, z AS back_log2_1p, z AS back_log10_1p
FROM domains
