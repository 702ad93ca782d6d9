-- uses: numeric_inputs, categorical_inputs
WITH filled AS (
    SELECT input_name, x, coalesce(x, median(x) OVER (PARTITION BY input_name)) AS filled_x
    FROM numeric_inputs
    WHERE side = 'train' AND input_name <> 'accident_history'
), categories AS (
    SELECT input_name, category, count(*) AS n FROM categorical_inputs WHERE side = 'train' GROUP BY ALL
), codes AS (
    SELECT input_name, x, count(*) AS n
    FROM numeric_inputs
    WHERE side = 'train' AND input_name = 'accident_history'
    GROUP BY ALL
)
SELECT input_name, 'num' AS kind, count(*) - count(x) AS n_missing, median(x) AS fill_number,
    NULL::VARCHAR AS fill_text, avg(filled_x) AS center, if(min(x) = max(x), 1, stddev_pop(filled_x)) AS spread,
    NULL::BIGINT AS n_categories
FROM filled GROUP BY input_name
UNION ALL
SELECT input_name, 'cat', sum(if(category IS NULL, n, 0))::BIGINT, NULL,
    any_value(category ORDER BY n DESC, category), NULL, NULL, nullif(count(category), 0)
FROM categories GROUP BY input_name
UNION ALL
SELECT input_name, 'bin', sum(if(x IS NULL, n, 0))::BIGINT, any_value(x ORDER BY n DESC, x), NULL, NULL, NULL, NULL
FROM codes GROUP BY input_name
