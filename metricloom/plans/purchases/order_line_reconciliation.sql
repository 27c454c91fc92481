SELECT order_id,
       CASE WHEN count(p.order_id) = 0 THEN 'no_order' WHEN count(i.order_id) = 0 THEN 'no_lines'
            WHEN count(p.amount_cents + i.amount_cents) < count(*) THEN 'missing_amount'
            WHEN max(p.amount_cents) <> sum(i.amount_cents) THEN 'total_differs' END AS problem,
       max(p.amount_cents) AS order_cents, count(i.order_id) AS line_count, sum(i.amount_cents)::BIGINT AS line_cents
FROM purchases p FULL JOIN purchase_items i USING (order_id)
GROUP BY order_id
HAVING problem IS NOT NULL
