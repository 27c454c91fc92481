WITH products AS (
    SELECT coalesce(category, 'unknown') AS category, product_id,
           coalesce(sum(amount_cents), 0)::BIGINT AS revenue_cents,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM purchase_items WHERE order_id IN (SELECT order_id FROM purchases WHERE status = 'delivered')
    GROUP BY ALL
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue_cents DESC, product_id) AS product_rank,
       product_id, revenue_cents, units, orders,
       revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY category), 0) AS revenue_share
FROM products
QUALIFY product_rank <= 10
