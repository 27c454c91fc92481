-- The rows of `tests` with the upper tail of the chi-square distribution with df degrees of freedom.
-- The density is integrated by the trapezoid rule at the points chi_square / 2 + exp(u).
SELECT * REPLACE (CASE WHEN p_value < 1e-12 THEN 0 WHEN p_value > 1 THEN 1 ELSE p_value END AS p_value)
FROM (
    SELECT *, list_sum([
        exp(u / 20 + (df / 2 - 1) * ln(chi_square / 2 + exp(u / 20)) - chi_square / 2 - exp(u / 20)
            - lgamma(df / 2)) / 20
        FOR u IN CASE WHEN chi_square IS NOT NULL THEN range(-1400, 200) END
    ]) AS p_value
    FROM tests
)
