-- The model's categorical inputs in long form, nulls included.
-- uses: train_test_split
SELECT listing_id, side, input_name, category
FROM train_test_split UNPIVOT INCLUDE NULLS (
    category FOR input_name IN (make, fuel_type, transmission, service_history, color, body_type, drivetrain)
)
