SELECT date_trunc('month', ts)::DATE AS month, count(*) AS placed_orders,
       count(*) FILTER (status = 'delivered') AS orders,
       count(DISTINCT user_id) FILTER (status = 'delivered') AS buyers,
       coalesce(sum(amount_cents) FILTER (status = 'delivered'), 0)::BIGINT AS revenue_cents,
       avg(amount_cents) FILTER (status = 'delivered') AS avg_order_cents, orders / placed_orders AS completion_rate
FROM purchases
GROUP BY month
