-- uses: aged_listings
SELECT make, model_name, age_bucket, bucket_no, count(*) AS n, median(selling_price) AS median_price,
    median_price / first(median_price) OVER (PARTITION BY make, model_name ORDER BY bucket_no) * 100
        AS pct_of_newest_bucket
FROM aged_listings
WHERE make IS NOT NULL AND model_name IS NOT NULL
GROUP BY make, model_name, age_bucket, bucket_no
