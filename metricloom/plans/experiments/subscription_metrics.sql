SELECT arm, scope, count(DISTINCT a.user_id) AS users, count(DISTINCT a.user_id) FILTER (amount_cents > 0) AS payers,
       coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents, payers / users AS conversion,
       revenue_cents / users AS arpu, revenue_cents / nullif(payers, 0) AS arppu
FROM (SELECT *, unnest(['premium', 'all']) AS scope FROM ($first_assignments) WHERE experiment = 'premium_price') a
LEFT JOIN (SELECT DISTINCT * FROM payments WHERE ts < '2024-07-01') p
    ON p.user_id = a.user_id AND ts >= assigned_ts AND (scope = 'all' OR product = 'premium')
GROUP BY arm, scope
