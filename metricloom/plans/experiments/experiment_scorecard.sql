WITH plan AS (
    SELECT *, min(arm) OVER whole AS control_arm, weight / sum(weight) OVER whole AS share
    FROM experiment_arms WHERE weight > 0 WINDOW whole AS (PARTITION BY experiment)
),
units AS (
    SELECT experiment, arm,
           (SELECT coalesce(sum(amount_cents), 0) FROM (SELECT DISTINCT * FROM payments) p
            WHERE p.user_id = a.user_id AND ts >= assigned_ts AND ts < '2024-07-01') AS revenue,
           (SELECT count(DISTINCT event_id) FROM feed_actions f
            WHERE f.user_id = a.user_id AND action = 'like' AND ts >= assigned_ts AND ts < '2024-07-01') AS likes
    FROM ($first_assignments) a
),
sizes AS (
    SELECT experiment, arm, count(likes) AS users, share * sum(users) OVER (PARTITION BY experiment) AS expected_n
    FROM plan LEFT JOIN units USING (experiment, arm) GROUP BY experiment, arm, share
),
ratio_checks AS (
    WITH tests AS (
        SELECT experiment, sum((users - expected_n) ** 2 / nullif(expected_n, 0)) AS chi_square, count(*) - 1 AS df
        FROM sizes GROUP BY experiment HAVING df > 0
    )
    SELECT experiment, p_value AS srm_p FROM ($with_chi_square_p_value)
),
members AS (
    SELECT p.experiment, p.arm, control_arm, u.arm = p.arm AS in_test,
           unnest(['revenue', 'likes']) AS metric, unnest([revenue, likes])::BIGINT AS value
    FROM plan p LEFT JOIN units u ON u.experiment = p.experiment AND u.arm IN (p.arm, control_arm)
    WHERE p.arm <> control_arm
),
tests AS (
    SELECT experiment, arm, metric, control_arm, $two_samples, welch_t ** 2 AS f_stat, 1 AS df1, welch_df AS df2
    FROM members GROUP BY experiment, arm, metric, control_arm
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY p_value NULLS LAST) AS i,
           count(p_value) OVER (PARTITION BY experiment) AS m
    FROM ($with_f_p_value)
)
SELECT experiment, arm, metric, control_arm, n0 AS n_control, n1 AS n_arm, expected_n, mean1 - mean0 AS diff, p_value,
       CASE WHEN p_value IS NOT NULL
            THEN least(max((m - i + 1) * p_value) OVER (PARTITION BY experiment ORDER BY i), 1) END AS p_holm,
       srm_p,
       CASE WHEN srm_p < 0.001 THEN 'invalid' WHEN p_holm < 0.05 AND diff > 0 THEN 'success'
            WHEN p_holm < 0.05 THEN 'failure' ELSE 'inconclusive' END AS verdict
FROM ordered JOIN sizes USING (experiment, arm) JOIN ratio_checks USING (experiment)
