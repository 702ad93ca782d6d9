-- uses: category_prices
SELECT grouped_by, category, count(*) AS n, avg(selling_price) AS mean_price, median(selling_price) AS median_price,
    row_number() OVER (PARTITION BY grouped_by ORDER BY mean_price DESC, category)::INT AS place
FROM category_prices
WHERE grouped_by IN ('make', 'body_type', 'fuel_type', 'transmission', 'owners', 'accident_history')
GROUP BY grouped_by, category
