-- Every raw listing, parsed and trimmed, with the outcome of cleaning.
WITH blanked AS (
    SELECT listing_id, listed_at,
        CASE WHEN COLUMNS(* EXCLUDE (listing_id, listed_at)) NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
            '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN COLUMNS(* EXCLUDE (listing_id, listed_at)) END
    FROM listings
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY make, model_name, model_year, fuel_type, transmission, engine_size, mileage, horsepower, torque,
            owners, accident_history, service_history, color, body_type, drivetrain, fuel_efficiency, location_name,
            selling_price
        ORDER BY listing_id
    ) AS copy_no,
    [model_year, engine_size, mileage, horsepower, torque, owners, accident_history, fuel_efficiency, selling_price]
        AS number_texts
    FROM blanked
), parsed AS (
    SELECT listing_id, listed_at, copy_no, number_texts,
        list_transform(number_texts, lambda cell: nullif(nullif(TRY_CAST(regexp_extract(
            cell, '^[ \t\n\v\f\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\n\v\f\r]*$', 1
        ) AS DOUBLE), 'inf'), '-inf')) AS numbers,
        list_transform(
            [make, model_name, fuel_type, transmission, service_history, color, body_type, drivetrain, location_name],
            lambda cell: regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ) AS texts
    FROM numbered
)
SELECT listing_id, listed_at, texts[1] AS make, texts[2] AS model_name, numbers[1] AS model_year,
    texts[3] AS fuel_type, texts[4] AS transmission, numbers[2] AS engine_size, numbers[3] AS mileage,
    numbers[4] AS horsepower, numbers[5] AS torque, numbers[6] AS owners, numbers[7] AS accident_history,
    texts[5] AS service_history, texts[6] AS color, texts[7] AS body_type, texts[8] AS drivetrain,
    numbers[8] AS fuel_efficiency, texts[9] AS location_name, numbers[9] AS selling_price,
    CASE
        WHEN copy_no > 1 THEN 'duplicate'
        WHEN selling_price IS NULL OR selling_price <= 0 THEN 'bad_price'
        WHEN mileage < 0 THEN 'bad_mileage'
        WHEN model_year NOT BETWEEN 1950 AND 2027 THEN 'bad_year'
        ELSE 'kept'
    END AS outcome,
    list_count(number_texts) - list_count(numbers) AS unreadable_cells
FROM parsed
