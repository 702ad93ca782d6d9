-- uses: build_features
WITH counts AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (listing_id))) FROM build_features
)
SELECT column_name, n_rows - n_present AS missing_count,
    round_even(missing_count / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS missing_pct,
    row_number() OVER (ORDER BY n_present, column_name)::INT AS place
FROM counts UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
