-- uses: clean_listings, numeric_summary
WITH layout AS (
    SELECT max_value - min_value AS span,
        min_value - if(span = 0, 0.5, 0) AS low, max_value + if(span = 0, 0.5, 0) AS high,
        least(span / (log2(n) + 1), greatest(2 * (q3 - q1) / pow(n, 1 / 3), span / (2 * sqrt(n)))) AS width,
        if(span = 0, 1, ceil(span / width))::INT AS n_bins
    FROM numeric_summary
    WHERE column_name = 'selling_price'
), bins AS (
    SELECT bin_no::INT AS bin_no, bin_no = n_bins - 1 AS is_last, low + bin_no * ((high - low) / n_bins) AS lower_edge,
        if(is_last, high, low + (bin_no + 1) * ((high - low) / n_bins)) AS upper_edge
    FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM layout)
)
SELECT bin_no, lower_edge, upper_edge, count(selling_price) AS n
FROM bins LEFT JOIN clean_listings ON selling_price >= lower_edge AND selling_price < if(is_last, 'inf', upper_edge)
GROUP BY ALL
