WITH samples AS (
    SELECT metric, $two_samples
    FROM (
        SELECT arm = 'test' AS in_test, unnest(['arpu', 'conversion']) AS metric, unnest([revenue, paid::INT]) AS value
        FROM ($premium_users) WHERE arm IN ('control_1', 'control_2', 'test')
    )
    GROUP BY metric
)
SELECT metric, n0 AS n_control, n1 AS n_test, mean0 AS mean_control,
       (1.959964 + 0.841621) * sqrt(variance0 / n0 + variance1 / n1) AS detectable_diff,
       detectable_diff / nullif(abs(mean0), 0) AS detectable_lift,
       ceil((variance0 + variance1) * ((1.959964 + 0.841621) / nullif(0.05 * mean0, 0)) ** 2)::BIGINT AS users_per_side
FROM samples
