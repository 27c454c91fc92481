SELECT a.*, coalesce(sum(amount_cents) FILTER (date_diff('month', o.cohort, month) = age_months), 0)::BIGINT
    AS revenue_cents,
       coalesce(sum(amount_cents), 0)::BIGINT AS cumulative_cents, cumulative_cents / cohort_size AS cumulative_per_user
FROM ($buyer_cohort_ages) a
JOIN ($buyers_orders) o ON o.cohort = a.cohort AND date_diff('month', o.cohort, month) <= age_months
GROUP BY a.cohort, age_months, cohort_size
