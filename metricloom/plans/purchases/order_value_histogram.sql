WITH binned AS (
    SELECT CASE WHEN amount_cents < 0 THEN 0 WHEN amount_cents > 50000 THEN 26
                ELSE least(amount_cents // 2000 + 1, 25) END AS bin, order_id
    FROM purchases WHERE status = 'delivered' AND amount_cents IS NOT NULL
)
SELECT bin::INT AS bin, CASE WHEN bin > 0 THEN (bin - 1) * 2000 END AS from_cents,
       CASE WHEN bin < 26 THEN bin * 2000 END AS to_cents, count(order_id) AS orders,
       count(order_id) / nullif((SELECT count(*) FROM binned), 0) AS share
FROM range(27) bins(bin) LEFT JOIN binned USING (bin)
GROUP BY bin
