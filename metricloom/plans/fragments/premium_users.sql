-- Each user of the price experiment with their premium revenue since assignment.
SELECT a.user_id, arm, coalesce(sum(amount_cents), 0)::BIGINT AS revenue, coalesce(max(amount_cents) > 0, false) AS paid
FROM ($first_assignments) a
LEFT JOIN (SELECT DISTINCT * FROM payments WHERE product = 'premium' AND ts < '2024-07-01') p
    ON p.user_id = a.user_id AND ts >= assigned_ts
WHERE experiment = 'premium_price'
GROUP BY ALL
