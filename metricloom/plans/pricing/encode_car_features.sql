WITH used AS (
    SELECT *, dense_rank() OVER (ORDER BY body) AS body_level, count(DISTINCT body) OVER () AS bodies,
           dense_rank() OVER (ORDER BY fuel) AS fuel_level, count(DISTINCT fuel) OVER () AS fuels,
           dense_rank() OVER (ORDER BY drive) AS drive_level, count(DISTINCT drive) OVER () AS drives
    FROM cars
    WHERE isfinite(price) AND COLUMNS(* EXCLUDE (brand, description)) IS NOT NULL
)
SELECT car_id, price,
       ([horsepower, engine_cc, weight_kg, length_mm, doors, age_years, mileage_km]
        || [(body_level = level)::INT FOR level IN range(2, bodies + 1)]
        || [(fuel_level = level)::INT FOR level IN range(2, fuels + 1)]
        || [(drive_level = level)::INT FOR level IN range(2, drives + 1)])::DOUBLE[] AS features
FROM used
