SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS active_days,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       last(post_id ORDER BY ts, event_id) AS last_post_id
FROM (SELECT DISTINCT * FROM feed_actions WHERE user_id IS NOT NULL)
GROUP BY user_id
