-- uses: numeric_values, numeric_summary
WITH fences AS (
    SELECT column_name, q1, q3, unnest(['mild', 'extreme']) AS fence, unnest([1.5, 3]) * (q3 - q1) AS reach
    FROM numeric_summary
)
SELECT column_name, fence, q1, q3, q1 - reach AS lower_bound, q3 + reach AS upper_bound,
    count(*) FILTER (x < q1 - reach - 1e-9) AS n_below, count(*) FILTER (x > q3 + reach + 1e-9) AS n_above
FROM fences JOIN numeric_values USING (column_name)
GROUP BY column_name, fence, q1, q3, reach
