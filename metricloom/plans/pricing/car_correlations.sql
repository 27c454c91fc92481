WITH numbers AS (SELECT * FROM ($car_numbers) WHERE number IS NOT NULL),
names AS (
    SELECT ['horsepower', 'engine_cc', 'weight_kg', 'length_mm', 'doors', 'age_years', 'mileage_km', 'price'] AS listed
),
pairs AS (
    SELECT a.name AS x, b.name AS y, count(*) AS present,
           CASE WHEN count(DISTINCT a.number) > 1 AND count(DISTINCT b.number) > 1 THEN corr(a.number, b.number) END
               AS r
    FROM numbers a JOIN numbers b USING (car_id) GROUP BY ALL
)
SELECT x, y, coalesce(present, 0) AS n, r
FROM (SELECT x, unnest(listed) AS y FROM (SELECT listed, unnest(listed) AS x FROM names)) LEFT JOIN pairs USING (x, y)
