WITH units AS (
    SELECT *, (SELECT min(ts) FROM payments p
               WHERE p.user_id = a.user_id AND product = 'trial' AND ts >= assigned_ts AND ts < '2024-07-01') AS trial_ts
    FROM ($first_assignments) a WHERE experiment = 'premium_price'
),
outcomes AS (
    SELECT *, EXISTS (SELECT * FROM payments p WHERE p.user_id = u.user_id AND product = 'premium'
                      AND amount_cents > 0 AND ts >= trial_ts AND ts < '2024-07-01') AS charged
    FROM units u
)
SELECT arm, count(*) AS users, count(trial_ts) AS trials, count(*) FILTER (charged) AS converted,
       converted / nullif(trials, 0) AS conversion
FROM outcomes GROUP BY arm
