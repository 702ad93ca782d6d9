-- uses: clean_listings
WITH peers AS (
    SELECT make, model_name, model_year, count(*) AS n_peers,
        quantile_cont(selling_price, 0.25) AS q1, quantile_cont(selling_price, 0.75) AS q3
    FROM clean_listings
    GROUP BY ALL
)
SELECT listing_id, selling_price, n_peers, q1, q3, if(selling_price < q1, 'low', 'high') AS direction,
    if(selling_price BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1), 'mild', 'extreme') AS severity
FROM clean_listings JOIN peers USING (make, model_name, model_year)
WHERE selling_price NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
