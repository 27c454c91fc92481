-- Aggregates of `value` on the two sides of `in_test`, and Welch's statistic.
count(value) FILTER (NOT in_test) AS n0,
count(value) FILTER (in_test) AS n1,
avg(value) FILTER (NOT in_test) AS mean0,
avg(value) FILTER (in_test) AS mean1,
var_samp(value) FILTER (NOT in_test) AS variance0,
var_samp(value) FILTER (in_test) AS variance1,
CASE WHEN count(DISTINCT (in_test, value)) FILTER (in_test IS NOT NULL) > 2 THEN variance0 / n0 + variance1 / n1 END
    AS squared_error,
(mean1 - mean0) / sqrt(squared_error) AS welch_t,
squared_error ** 2 / ((variance0 / n0) ** 2 / (n0 - 1) + (variance1 / n1) ** 2 / (n1 - 1)) AS welch_df
