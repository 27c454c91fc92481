WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders, count(DISTINCT order_id) OVER () AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM purchase_items JOIN purchases USING (order_id) WHERE status = 'delivered')
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS pair_orders, a.orders AS product_orders,
       b.orders AS other_orders, pair_orders / a.baskets AS support, pair_orders / a.orders AS confidence,
       confidence / (b.orders / a.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING pair_orders >= 3
