-- One row per car and numeric column; a price that is not finite is null.
SELECT car_id,
       unnest(['horsepower', 'engine_cc', 'weight_kg', 'length_mm', 'doors', 'age_years', 'mileage_km', 'price'])
           AS name,
       unnest([horsepower, engine_cc, weight_kg, length_mm, doors, age_years, mileage_km,
               CASE WHEN isfinite(price) THEN price END]) AS number
FROM cars
