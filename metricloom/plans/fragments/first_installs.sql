SELECT user_id, ts AS install_ts, $channel_name AS channel
FROM app_events WHERE event_type = 'install' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1
