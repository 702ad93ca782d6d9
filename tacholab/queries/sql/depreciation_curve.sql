-- uses: aged_listings
SELECT age_bucket, bucket_no, count(*) AS n, avg(selling_price) AS mean_price, median(selling_price) AS median_price,
    round_even(median_price / first(median_price) OVER (ORDER BY bucket_no) * 100 * 10, 0) / 10 AS pct_of_newest_bucket
FROM aged_listings
GROUP BY age_bucket, bucket_no
