SELECT user_id, recency_days, frequency, monetary_cents, r AS r_score, f AS f_score, m AS m_score,
       concat(r, f, m) AS rfm_code, segment
FROM ($rfm_by_quarter) WHERE as_of = '2024-07-01'
