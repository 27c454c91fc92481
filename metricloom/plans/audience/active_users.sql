SELECT grain, date_trunc(grain, ts)::DATE AS period_start, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM app_events)
WHERE event_type <> 'ad_click' AND user_id IS NOT NULL
GROUP BY ALL
