-- Completed orders of known users, with their month and the month of the user's first one.
SELECT *, date_trunc('month', ts)::DATE AS month,
       min(date_trunc('month', ts)::DATE) OVER (PARTITION BY user_id) AS cohort
FROM purchases WHERE status = 'delivered' AND user_id IS NOT NULL AND ts < '2024-07-01'
