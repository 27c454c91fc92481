WITH used AS (
    SELECT car_id, price, [body, fuel, drive] AS labels,
        [horsepower, engine_cc, weight_kg, length_mm, doors, age_years, mileage_km]::DOUBLE[] AS numbers
    FROM cars
    WHERE isfinite(price) AND list_count(labels) = 3 AND list_count(numbers) = 7
), chosen AS (
    SELECT car_id, unnest([1, 2, 3]) AS category, unnest(labels) AS level FROM used
), indicators AS (
    SELECT category, level, (6 + row_number() OVER (ORDER BY category, level))::INTEGER AS position
    FROM (SELECT DISTINCT category, level FROM chosen QUALIFY level > min(level) OVER (PARTITION BY category))
), ones AS (
    SELECT car_id, list(position ORDER BY position) AS positions, list(1::DOUBLE) AS ones
    FROM chosen JOIN indicators USING (category, level)
    GROUP BY car_id
)
SELECT car_id, price, (SELECT 7 + count(*) FROM indicators)::INTEGER AS size,
    list_concat(range(7)::INTEGER[], positions) AS indices, list_concat(numbers, ones.ones) AS "values"
FROM used LEFT JOIN ones USING (car_id)
