-- Pearson's statistic per (key_1, key_2) of `observations`, over all cells of the table of a by b.
SELECT key_1, key_2, n, (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS df,
       CASE WHEN df > 0 THEN sum((coalesce(in_cell, 0) - in_a * in_b / n) ** 2 / (in_a * in_b / n)) END AS chi_square
FROM (SELECT key_1, key_2, count(*) AS n FROM observations GROUP BY ALL)
JOIN (SELECT key_1, key_2, a, count(*) AS in_a FROM observations GROUP BY ALL) USING (key_1, key_2)
JOIN (SELECT key_1, key_2, b, count(*) AS in_b FROM observations GROUP BY ALL) USING (key_1, key_2)
LEFT JOIN (SELECT key_1, key_2, a, b, count(*) AS in_cell FROM observations GROUP BY ALL) USING (key_1, key_2, a, b)
GROUP BY key_1, key_2, n
