SELECT p.event_id, p.user_id, p.amount_cents,
       coalesce(first(t.channel ORDER BY t.ts, t.event_id), 'unknown') AS first_channel,
       coalesce(last(t.channel ORDER BY t.ts, t.event_id), 'unknown') AS last_channel, max(t.ts) AS last_touch_ts
FROM (FROM app_events WHERE event_type = 'purchase') p
LEFT JOIN (SELECT user_id, ts, event_id, $channel_name AS channel FROM app_events WHERE event_type = 'ad_click') t
    ON t.user_id = p.user_id AND t.ts <= p.ts
GROUP BY ALL
