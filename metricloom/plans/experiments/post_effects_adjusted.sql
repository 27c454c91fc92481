WITH viewers AS (
    SELECT post_id, user_id, arm, bool_or(action = 'like') AS liked
    FROM ($first_assignments) JOIN feed_actions USING (user_id)
    WHERE experiment = 'feed_ranker' AND arm IN ('control', 'test') AND ts >= assigned_ts AND ts < '2024-07-01'
      AND post_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(action = 'view')
),
tests AS (
    SELECT post_id, count(*) FILTER (arm = 'control') AS viewers_control,
           count(*) FILTER (arm = 'control' AND liked) AS likers_control,
           count(*) FILTER (arm = 'test') AS viewers_test, count(*) FILTER (arm = 'test' AND liked) AS likers_test,
           avg(liked::INT) AS pooled, 1 AS df,
           (likers_test / viewers_test - likers_control / viewers_control) ** 2
               / (pooled * (1 - pooled) * (1 / viewers_control + 1 / viewers_test)) AS chi_square
    FROM viewers GROUP BY post_id
    HAVING viewers_control >= 5 AND viewers_test >= 5 AND pooled > 0 AND pooled < 1
),
ordered AS (SELECT *, row_number() OVER (ORDER BY p_value) AS i, count(*) OVER () AS m FROM ($with_chi_square_p_value))
SELECT post_id, viewers_control, likers_control, viewers_test, likers_test, p_value,
       least(max((m - i + 1) * p_value) OVER (ORDER BY i), 1) AS p_holm,
       least(min(m * p_value / i) OVER (ORDER BY i DESC), 1) AS p_bh
FROM ordered
