WITH units AS ($premium_users),
sample_ratio AS (
    WITH sizes AS (
        SELECT count(user_id) AS size, avg(count(user_id)) OVER () AS expected
        FROM (SELECT unnest(['control_1', 'control_2', 'test']) AS arm) LEFT JOIN units USING (arm) GROUP BY arm
    ),
    tests AS (SELECT sum((size - expected) ** 2 / nullif(expected, 0)) AS chi_square, 2 AS df FROM sizes)
    $with_chi_square_p_value
),
comparisons AS (
    WITH tests AS (
        SELECT control_arm, $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2
        FROM (SELECT unnest(['control_1', 'control_2']) AS control_arm)
        LEFT JOIN (SELECT arm, arm = 'test' AS in_test, revenue AS value FROM units) ON arm IN (control_arm, 'test')
        GROUP BY control_arm
    )
    SELECT *, (SELECT p_value FROM sample_ratio) AS srm_p FROM ($with_f_p_value)
)
SELECT control_arm, n0 AS n_control, n1 AS n_test, mean0 AS arpu_control, mean1 AS arpu_test, welch_t AS t_stat,
       p_value,
       srm_p, CASE WHEN srm_p < 0.001 THEN 'invalid' WHEN p_value < 0.05 AND t_stat > 0 THEN 'success'
                   WHEN p_value < 0.05 THEN 'failure' ELSE 'inconclusive' END AS verdict
FROM comparisons
