SELECT user_id, age, coalesce(region, 'unknown') AS region, max(ts) AS last_premium_ts
FROM app_users JOIN payments USING (user_id)
WHERE age BETWEEN 18 AND 54 AND product = 'premium' AND amount_cents > 0 AND ts < '2024-07-01'
  AND user_id IN (SELECT user_id FROM feed_actions WHERE ts >= '2024-06-01' AND ts < '2024-07-01')
GROUP BY ALL
HAVING last_premium_ts < '2024-06-01'
