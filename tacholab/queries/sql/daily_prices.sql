-- uses: judged_listings
SELECT make_timestamp(epoch_us(listed_at))::DATE AS listed_on, make, count(*) AS n, avg(selling_price) AS mean_price,
    min(selling_price) AS min_price, max(selling_price) AS max_price
FROM judged_listings
WHERE listed_at IS NOT NULL AND make IS NOT NULL AND selling_price > 0 AND coalesce(mileage, 0) >= 0
    AND coalesce(model_year BETWEEN 1950 AND 2027, true)
GROUP BY listed_on, make
