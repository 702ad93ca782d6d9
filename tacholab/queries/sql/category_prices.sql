-- Each listing's price under every attribute that it has a value for.
-- uses: build_features
WITH as_text AS (
    SELECT selling_price, make, model_name, fuel_type, transmission, service_history, color, body_type, drivetrain,
        location_name, regexp_replace(COLUMNS(['owners', 'accident_history', 'vehicle_age'])::VARCHAR, '\.0$', '')
    FROM build_features
)
SELECT grouped_by, category, selling_price
FROM as_text UNPIVOT (category FOR grouped_by IN (COLUMNS(* EXCLUDE (selling_price))))
