SELECT cohort, unnest(range(date_diff('month', cohort, DATE '2024-07-01'))) AS age_months, cohort_size
FROM (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM ($buyers_orders) GROUP BY cohort)
