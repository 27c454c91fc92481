-- Each user who opened the app, with the times of the five steps that follow one another.
SELECT u.user_id, [opened, s.ts, v.ts, c.ts, p.ts] AS times, opened + INTERVAL 72 HOUR AS deadline
FROM (SELECT user_id, min(ts) AS opened FROM app_events WHERE event_type = 'open' GROUP BY user_id) u
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'search') s ON s.user_id = u.user_id AND opened < s.ts
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'view_item') v ON v.user_id = u.user_id AND s.ts < v.ts
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'add_to_cart') c ON c.user_id = u.user_id AND v.ts < c.ts
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'purchase') p ON p.user_id = u.user_id AND c.ts < p.ts
WHERE u.user_id IS NOT NULL
