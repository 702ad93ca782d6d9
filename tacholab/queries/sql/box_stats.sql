-- uses: category_prices
WITH boxes AS (
    SELECT grouped_by, category, quantile_cont(selling_price, 0.25) AS q1, median(selling_price) AS median_price,
        quantile_cont(selling_price, 0.75) AS q3
    FROM category_prices
    WHERE grouped_by <> 'owners'
    GROUP BY ALL
), prices AS (
    SELECT *, selling_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM boxes JOIN category_prices USING (grouped_by, category)
)
SELECT grouped_by, category, count(*) AS n, least(min(selling_price) FILTER (inside), q1) AS whisker_low,
    q1, median_price, q3, greatest(max(selling_price) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    row_number() OVER (PARTITION BY grouped_by ORDER BY median_price DESC, category)::INT AS place
FROM prices
GROUP BY grouped_by, category, q1, median_price, q3
