-- uses: clean_listings
SELECT location_name, row_number() OVER (ORDER BY avg(selling_price) DESC, location_name)::INT AS place,
    count(*) AS n, avg(selling_price) AS mean_price, median(selling_price) AS median_price
FROM clean_listings
WHERE location_name IS NOT NULL
GROUP BY location_name
HAVING n >= 5
QUALIFY place <= 10
