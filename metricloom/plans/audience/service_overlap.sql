SELECT grain, period_start, count(*) FILTER (NOT in_messenger) AS feed_only,
       count(*) FILTER (NOT in_feed) AS messenger_only,
       count(*) FILTER (in_feed AND in_messenger) AS both_services, count(*) AS either_service
FROM (
    SELECT grain, date_trunc(grain, ts)::DATE AS period_start, user_id,
           bool_or(service = 'feed') AS in_feed, bool_or(service = 'messenger') AS in_messenger
    FROM (SELECT *, unnest(['day', 'week']) AS grain FROM ($service_use)) GROUP BY ALL
)
GROUP BY ALL
