WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', ts)::DATE AS month
    FROM app_events WHERE event_type <> 'ad_click' AND user_id IS NOT NULL
),
installers AS (
    SELECT f.*, date_trunc('month', install_ts)::DATE AS month, a.user_id AS retained_user
    FROM ($install_funnel) f
    LEFT JOIN active a ON a.user_id = f.user_id AND date_diff('month', install_ts, a.month) = 1
),
best AS (
    SELECT month, first(channel ORDER BY conversion DESC, installs DESC, channel) AS best_channel
    FROM (
        SELECT month, channel, count(*) AS installs, count(purchase_ts) / count(*) AS conversion
        FROM installers GROUP BY ALL
    )
    GROUP BY month
)
SELECT month, mau, count(user_id) AS installs, count(retained_user) AS retained, count(view_ts) AS viewed,
       count(cart_ts) AS carted, count(purchase_ts) AS bought, bought / nullif(installs, 0) AS conversion, best_channel
FROM (SELECT month, count(*) AS mau FROM active GROUP BY month)
LEFT JOIN installers USING (month)
LEFT JOIN best USING (month)
GROUP BY month, mau, best_channel
