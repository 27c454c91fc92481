WITH cells AS (
    $car_numbers
    UNION ALL BY NAME
    SELECT car_id, unnest(['brand', 'body', 'fuel', 'drive']) AS name, unnest([brand, body, fuel, drive]) AS label
    FROM cars
)
SELECT name AS column_name, count(number) + count(label) AS n_present, count(car_id) - n_present AS n_missing,
       count(DISTINCT number) + count(DISTINCT label) AS n_distinct, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median, quantile_cont(number, 0.75) AS q3,
       max(number) AS max_value, avg(number) AS mean, stddev_samp(number) AS std_dev
FROM (
    SELECT unnest(['brand', 'body', 'fuel', 'drive', 'horsepower', 'engine_cc', 'weight_kg', 'length_mm', 'doors',
                   'age_years', 'mileage_km', 'price']) AS name
) LEFT JOIN cells USING (name)
GROUP BY name
