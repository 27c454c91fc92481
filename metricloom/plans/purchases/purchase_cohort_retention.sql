SELECT a.*, count(DISTINCT user_id) AS active, count(DISTINCT user_id) / cohort_size AS retention
FROM ($buyer_cohort_ages) a
LEFT JOIN ($buyers_orders) o ON o.cohort = a.cohort AND date_diff('month', o.cohort, month) = age_months
GROUP BY a.cohort, age_months, cohort_size
