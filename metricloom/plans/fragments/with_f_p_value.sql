-- The rows of `tests` with the upper tail of F(df1, df2) beyond f_stat. The density is integrated by
-- the trapezoid rule at the points f_stat + exp(u), which is exact to the last few digits.
SELECT * REPLACE (CASE WHEN p_value < 1e-12 THEN 0 WHEN p_value > 1 THEN 1 ELSE p_value END AS p_value)
FROM (
    SELECT *, list_sum([
        exp(u / 20 + lgamma((df1 + df2) / 2) - lgamma(df1 / 2) - lgamma(df2 / 2) + df1 / 2 * ln(df1 / df2)
            + (df1 / 2 - 1) * ln(f_stat + exp(u / 20))
            - (df1 + df2) / 2 * ln(1 + df1 / df2 * (f_stat + exp(u / 20)))) / 20
        FOR u IN CASE WHEN f_stat IS NOT NULL THEN range(-1400, 1400) END
    ]) AS p_value
    FROM tests
)
