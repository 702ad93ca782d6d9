-- The eight numeric columns in long form, nulls included.
-- uses: clean_listings
SELECT listing_id, column_name, x
FROM clean_listings UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (model_year, engine_size, mileage, horsepower, torque, owners, fuel_efficiency, selling_price)
)
