WITH units AS ($first_assignments),
sizes AS (
    SELECT experiment, arm, weight, count(user_id) AS users,
           (SELECT count(*) FROM units u WHERE u.experiment = a.experiment) AS assigned
    FROM experiment_arms a LEFT JOIN units USING (experiment, arm)
    WHERE weight > 0 GROUP BY a.experiment, a.arm, weight
),
shares AS (
    SELECT *, sum(users) OVER whole * weight / sum(weight) OVER whole AS expected,
           (assigned - sum(users) OVER whole)::BIGINT AS unplanned_users, count(*) OVER whole - 1 AS df
    FROM sizes WINDOW whole AS (PARTITION BY experiment)
),
tests AS (
    SELECT *, CASE WHEN df > 0 THEN sum((users - expected) ** 2 / nullif(expected,
           0)) OVER (PARTITION BY experiment) END
           AS chi_square
    FROM shares
)
SELECT experiment, arm, users, expected, unplanned_users, chi_square, p_value, p_value >= 0.001 AS passed
FROM ($with_chi_square_p_value)
