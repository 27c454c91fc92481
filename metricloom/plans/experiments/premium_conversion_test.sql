WITH arms AS (
    SELECT arm, count(*) AS n, count(*) FILTER (paid) AS payers, payers / n AS rate FROM ($premium_users) GROUP BY arm
),
tests AS (
    SELECT base_arm, other_arm, coalesce(b.n, 0) AS n_base, coalesce(o.n, 0) AS n_other, b.rate AS rate_base,
           o.rate AS rate_other, o.rate - b.rate AS diff, (b.payers + o.payers) / (b.n + o.n) AS pooled,
           diff / nullif(sqrt(pooled * (1 - pooled) * (1 / b.n + 1 / o.n)), 0) AS z, z * z AS chi_square, 1 AS df,
           1.959964 * nullif(sqrt(b.rate * (1 - b.rate) / b.n + o.rate * (1 - o.rate) / o.n), 0) AS margin
    FROM (VALUES ('control_1', 'test'), ('control_2', 'test'), ('control_1', 'control_2')) pairs(base_arm, other_arm)
    LEFT JOIN arms b ON b.arm = base_arm
    LEFT JOIN arms o ON o.arm = other_arm
)
SELECT base_arm, other_arm, n_base, n_other, rate_base, rate_other, diff, z, p_value, diff - margin AS ci_low,
       diff + margin AS ci_high
FROM ($with_chi_square_p_value)
