-- uses: clean_listings
WITH codes AS (
    SELECT accident_history, count(*) AS n, avg(selling_price) AS mean_price, median(selling_price) AS median_price
    FROM clean_listings
    WHERE accident_history IS NOT NULL
    GROUP BY ALL
), penalty AS (
    SELECT max(mean_price) FILTER (accident_history = 0) AS unharmed,
        (unharmed - max(mean_price) FILTER (accident_history = 1)) / unharmed * 100 AS pct
    FROM codes
)
SELECT accident_history, CASE accident_history WHEN 0 THEN 'No Accident' WHEN 1 THEN 'Accident' END AS label,
    n, mean_price, median_price,
    (SELECT round_even(pct * 100, 0) / 100 FROM penalty) * if(accident_history = 0, 0, 1) AS penalty_vs_no_accident_pct
FROM codes
