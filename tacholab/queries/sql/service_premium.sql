-- uses: clean_listings
WITH levels AS (
    SELECT service_history,
        list_position(['No Service', 'Partial Service', 'Full Service'], service_history) AS level_no,
        count(*) AS n, avg(selling_price) AS mean_price, median(selling_price) AS median_price
    FROM clean_listings
    WHERE level_no IS NOT NULL
    GROUP BY ALL
), premium AS (
    SELECT max(median_price) FILTER (level_no = 1) AS unserviced,
        (max(median_price) FILTER (level_no = 3) - unserviced) / unserviced * 100 AS pct
    FROM levels
)
SELECT *, (SELECT round_even(pct * 100, 0) / 100 FROM premium) AS premium_vs_no_service_pct FROM levels
