-- Each installer with the earliest view, cart and purchase that follow one another, without a time limit.
SELECT i.*, v.ts AS view_ts, c.ts AS cart_ts, p.ts AS purchase_ts
FROM ($first_installs) i
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'view_item') v ON v.user_id = i.user_id AND install_ts < v.ts
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'add_to_cart') c ON c.user_id = i.user_id AND v.ts < c.ts
ASOF LEFT JOIN (FROM app_events WHERE event_type = 'purchase') p ON p.user_id = i.user_id AND c.ts < p.ts
