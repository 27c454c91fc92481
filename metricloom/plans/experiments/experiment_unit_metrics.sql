WITH units AS ($first_assignments),
in_feed AS (
    SELECT experiment, user_id, $feed_figures
    FROM units JOIN (SELECT DISTINCT * FROM feed_actions) USING (user_id)
    WHERE ts >= assigned_ts AND ts < '2024-07-01' GROUP BY ALL
),
billed AS (
    SELECT experiment, user_id, sum(amount_cents)::BIGINT AS revenue, bool_or(amount_cents > 0) AS positive
    FROM units JOIN (SELECT DISTINCT * FROM payments) USING (user_id)
    WHERE ts >= assigned_ts AND ts < '2024-07-01' GROUP BY ALL
)
SELECT experiment, user_id, arm, assigned_ts, arms_seen, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes, ctr,
       coalesce(revenue, 0) AS revenue_cents, coalesce(positive, false) AS paid
FROM units
JOIN (
    SELECT experiment, user_id, count(DISTINCT arm) AS arms_seen FROM assignments GROUP BY ALL
) USING (experiment, user_id)
LEFT JOIN in_feed USING (experiment, user_id)
LEFT JOIN billed USING (experiment, user_id)
