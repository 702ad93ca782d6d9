-- uses: judged_listings
SELECT outcome, count(listing_id) AS n, coalesce(sum(unreadable_cells), 0)::BIGINT AS unreadable_cells
FROM unnest(['duplicate', 'bad_price', 'bad_mileage', 'bad_year', 'kept']) AS outcomes(outcome)
LEFT JOIN judged_listings USING (outcome)
GROUP BY outcome
