-- The model's numeric and binary inputs in long form, nulls included.
-- uses: train_test_split
SELECT listing_id, side, input_name, x
FROM train_test_split UNPIVOT INCLUDE NULLS (x FOR input_name IN (
    engine_size, mileage, horsepower, torque, owners, fuel_efficiency, vehicle_age, mileage_per_year, power_per_liter,
    accident_history
))
