-- uses: clean_listings
WITH known AS (
    SELECT * FROM clean_listings WHERE body_type IS NOT NULL AND fuel_type IS NOT NULL
), grid AS (
    SELECT body_type, unnest((SELECT list(DISTINCT fuel_type) FROM known)) AS fuel_type
    FROM (SELECT DISTINCT body_type FROM known)
)
SELECT body_type, fuel_type, count(selling_price) AS n, round_even(median(selling_price), 0) AS median_price
FROM grid LEFT JOIN known USING (body_type, fuel_type)
GROUP BY ALL
