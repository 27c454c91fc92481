-- Every buyer's RFM values, scores and segment at the start of the second and of the third quarter.
SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'champion' WHEN r >= 3 AND f >= 3 THEN 'loyal'
               WHEN r >= 4 THEN 'recent' WHEN r <= 2 AND (f >= 3 OR m >= 4) THEN 'at_risk'
               WHEN r <= 2 THEN 'lost' ELSE 'regular' END AS segment
FROM (
    SELECT *, count(*) OVER (PARTITION BY as_of) AS n,
           (5 - 5 * (rank() OVER (PARTITION BY as_of ORDER BY recency_days) - 1) // n)::INT AS r,
           (1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY frequency) - 1) // n)::INT AS f,
           (1 + 5 * (rank() OVER (PARTITION BY as_of ORDER BY monetary_cents) - 1) // n)::INT AS m
    FROM (
        SELECT as_of, user_id, as_of - max(ts)::DATE AS recency_days, count(*) AS frequency,
               coalesce(sum(amount_cents), 0)::BIGINT AS monetary_cents
        FROM ($buyers_orders) JOIN (VALUES (DATE '2024-04-01'), (DATE '2024-07-01')) dates(as_of) ON ts < as_of
        GROUP BY as_of, user_id
    )
)
