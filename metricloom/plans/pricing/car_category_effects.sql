WITH labelled AS (
    SELECT *, avg(price) OVER (PARTITION BY feature) AS grand_mean, avg(price) OVER same_level AS level_mean,
           price > min(price) OVER same_level AS varies
    FROM (
        SELECT price, unnest(['brand', 'body', 'fuel', 'drive']) AS feature,
               unnest([nullif(lower(trim(brand, ' ')), ''), body, fuel, drive]) AS level
        FROM cars WHERE isfinite(price)
    )
    WHERE level IS NOT NULL
    WINDOW same_level AS (PARTITION BY feature, level)
),
tests AS (
    SELECT feature, count(price) AS n, count(DISTINCT level) AS levels, levels - 1 AS df1, n - levels AS df2,
           sum((level_mean - grand_mean) ** 2) AS between_levels,
           CASE WHEN levels > 1 AND bool_or(varies)
               THEN between_levels / df1 / (sum((price - level_mean) ** 2) / df2) END
               AS f_stat,
           CASE WHEN count(DISTINCT price) > 1 THEN between_levels / sum((price - grand_mean) ** 2) END AS eta_squared
    FROM (SELECT unnest(['brand', 'body', 'fuel', 'drive']) AS feature) LEFT JOIN labelled USING (feature)
    GROUP BY feature
)
SELECT feature, n, levels, f_stat, p_value, eta_squared FROM ($with_f_p_value)
