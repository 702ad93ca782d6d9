-- uses: clean_listings
SELECT * EXCLUDE (listed_at),
    CASE WHEN model_year > 2026 THEN 0 ELSE 2026 - model_year END AS vehicle_age,
    mileage / CASE WHEN vehicle_age = 0 THEN 0.5 ELSE vehicle_age END AS mileage_per_year,
    horsepower / nullif(engine_size, 0) AS power_per_liter,
    ln(selling_price) AS log_price
FROM clean_listings
