WITH units AS ($first_assignments),
observations AS (
    SELECT x.experiment AS key_1, y.experiment AS key_2, x.arm AS a, y.arm AS b
    FROM units x JOIN units y ON x.user_id = y.user_id AND x.experiment < y.experiment
),
tests AS ($independence_tests)
SELECT key_1 AS experiment_a, key_2 AS experiment_b, n AS shared_users, chi_square, df, p_value
FROM ($with_chi_square_p_value)
