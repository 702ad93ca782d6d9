-- uses: build_features
SELECT count(mileage_per_year) AS n,
    round_even(nullif(corr(mileage_per_year, selling_price), 'nan') * 10000, 0) / 10000 AS r
FROM build_features
