-- uses: fit_preprocessing
WITH entries AS (
    SELECT listing_id, side, input_name, kind || '__' || input_name AS feature,
        (coalesce(x, fill_number) - coalesce(center, 0)) / coalesce(spread, 1) AS feature_value
    FROM numeric_inputs JOIN fit_preprocessing USING (input_name)
    WHERE fill_number IS NOT NULL
    UNION ALL
    SELECT listing_id, side, input_name, 'cat__' || input_name || '_' || coalesce(category, fill_text), 1
    FROM categorical_inputs JOIN fit_preprocessing USING (input_name)
    WHERE fill_text IS NOT NULL
), features AS (
    SELECT feature, row_number() OVER (ORDER BY list_position([
        'engine_size', 'mileage', 'horsepower', 'torque', 'owners', 'fuel_efficiency', 'vehicle_age',
        'mileage_per_year', 'power_per_liter', 'make', 'fuel_type', 'transmission', 'service_history', 'color',
        'body_type', 'drivetrain', 'accident_history'
    ], input_name), feature)::INT - 1 AS feature_no
    FROM (SELECT DISTINCT input_name, feature FROM entries WHERE side = 'train')
)
SELECT listing_id, feature, feature_no, feature_value FROM entries JOIN features USING (feature)
