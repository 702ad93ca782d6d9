-- uses: correlation_matrix
SELECT column_a AS column_name, n, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_a)::INT AS place
FROM correlation_matrix
WHERE column_b = 'selling_price' AND column_a <> column_b
