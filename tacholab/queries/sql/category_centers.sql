-- uses: category_prices
SELECT grouped_by, category, avg(selling_price) AS mean_price, median(selling_price) AS median_price,
    row_number() OVER (PARTITION BY grouped_by ORDER BY mean_price DESC, category)::INT AS mean_place,
    row_number() OVER (PARTITION BY grouped_by ORDER BY median_price DESC, category)::INT AS median_place
FROM category_prices
WHERE grouped_by IN ('body_type', 'owners', 'make', 'vehicle_age')
GROUP BY grouped_by, category
