-- uses: build_features
SELECT listing_id, if(draw < 0.2 * pow(2, 32), 'test', 'train') AS side,
    if(side = 'train', draw % 5, NULL)::INT AS fold,
    engine_size, mileage, horsepower, torque, owners, fuel_efficiency, vehicle_age, mileage_per_year, power_per_liter,
    make, fuel_type, transmission, service_history, color, body_type, drivetrain, accident_history, log_price
FROM (SELECT *, ('0x' || md5(listing_id || ':42')[:8])::BIGINT AS draw FROM build_features)
