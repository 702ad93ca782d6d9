-- uses: clean_listings, numeric_summary
WITH grid AS (
    SELECT point_no::INT AS point_no, min_value + point_no * (max_value - min_value) / 199 AS price,
        std * pow(n, -0.2) AS bandwidth
    FROM (SELECT *, unnest(range(200)) AS point_no FROM numeric_summary)
    WHERE column_name = 'selling_price' AND min_value < max_value
)
SELECT point_no, price,
    (SELECT avg(exp(-pow((price - selling_price) / bandwidth, 2) / 2)) FROM clean_listings)
        / (bandwidth * sqrt(2 * pi())) AS density
FROM grid
